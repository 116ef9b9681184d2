"""Tables shared by a session's reports follow their feeds and hold only what was asked for."""

import os
import shutil
from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from starforge.plans.orders.reports import category_net_sales, run_current_product_snapshot, trace_products
from starforge.plans.warehouse import reports
from starforge.plans.warehouse.analytics import customer_segment_clusters, monthly_sales_forecast
from starforge.plans.warehouse.build import built_warehouse, run_dim_products, run_silver_categories
from starforge.sources import FEED_SCHEMAS, WAREHOUSE_FEEDS
from tests.conftest import data_dir


def test_reports_follow_a_replaced_feed(spark, tmp_path):
    for feed in WAREHOUSE_FEEDS:
        shutil.copyfile(f"{data_dir('sf0.001')}/{feed}.parquet", tmp_path / f"{feed}.parquet")
    source = str(tmp_path)
    before = run_silver_categories(spark, source).count()
    root = built_warehouse(spark, source).root.removeprefix("file:")
    assert sorted(os.listdir(f"{root}/bronze")) == ["erp_px_cat_g1v2"]
    assert os.listdir(f"{root}/silver") == ["silver_categories"]
    assert run_dim_products(spark, source).count() > 0
    assert sorted(os.listdir(f"{root}/bronze")) == ["crm_prd_info", "erp_px_cat_g1v2"]

    categories = pd.read_parquet(tmp_path / "erp_px_cat_g1v2.parquet")
    categories.iloc[:5].to_parquet(tmp_path / "erp_px_cat_g1v2.parquet")
    assert before > 5 and run_silver_categories(spark, source).count() == 5


def test_order_reports_follow_a_replaced_feed(spark, tmp_path):
    feed = pd.read_parquet(f"{data_dir('sf0.001')}/order_feed.parquet")
    path = tmp_path / "order_feed.parquet"
    feed.to_parquet(path)
    assert run_current_product_snapshot(spark, str(tmp_path)).count() > 1
    one = feed[feed["ProductId"].notna() & feed["OrderDate"].notna()].iloc[:1]
    one.to_parquet(path)
    rows = run_current_product_snapshot(spark, str(tmp_path)).collect()
    assert [r["ProductId"] for r in rows] == [one["ProductId"].iloc[0]]


def _dimension(spark):
    return spark.createDataFrame(
        [(3, "A", "y", "Y"), (1, "A", "x", "N"), (2, "B", "x", "Y"), (4, None, "x", "Y")],
        "Product_SK BIGINT, ProductId STRING, Category STRING, is_current STRING")


def test_trace_lists_all_versions_of_known_products(spark):
    dim = _dimension(spark)
    keys = lambda ids: [r["Product_SK"] for r in trace_products(dim, ids).collect()]
    assert keys(["A", "B", "A", None, "a", "C"]) == [1, 2, 3]
    assert keys([]) == []


def test_category_net_sales_counts_facts_of_current_versions(spark):
    fact = spark.createDataFrame([(1, 100.0), (3, 10.0), (3, 5.0), (2, 7.0), (None, 50.0)],
                                 "Product_SK BIGINT, Final_Price DOUBLE")
    rows = category_net_sales(fact, _dimension(spark)).collect()
    assert sorted((r[0], float(r[1])) for r in rows) == [("x", 7.0), ("y", 15.0)]


def test_forecast_continues_a_straight_line(spark):
    months = spark.range(6).select(
        F.expr("add_months(DATE'2024-01-01', CAST(id AS INT))").alias("order_month"),
        F.lit("US").alias("country"), (100.0 + 10 * F.col("id")).alias("total_sales"))
    rows = monthly_sales_forecast(months).orderBy("horizon").collect()
    assert [round(r["forecast_sales"], 6) for r in rows] == [160.0, 170.0, 180.0]


def test_clusters_separate_small_and_large_customers(spark):
    # Made-up customers 1-6 buy little, 7-12 much; customer 13's quantities are unknown.
    lines = [(c, f"O{c}-{i}", 1 if c < 7 else 10, 5.0 if c < 7 else 900.0)
             for c in range(1, 13) for i in range(2 if c < 7 else 20)] + [(13, "O13", None, 5.0)]
    fact = spark.createDataFrame(lines, "customer_key long, order_number string, quantity int, sales_amount double")
    customers = spark.range(1, 14).select(F.col("id").alias("customer_key"), F.col("id").alias("customer_id"))
    rows = {r["customer_id"]: r for r in customer_segment_clusters(fact, customers, k=2).collect()}
    assert {c: r["segment_rank"] for c, r in rows.items()} == {c: 1 if 7 <= c <= 12 else 2 for c in range(1, 14)}
    assert (rows[1]["cust_tier"], rows[7]["cust_tier"]) == ("Tier-3", "Tier-1")
    assert rows[13]["total_quantity"] is None and rows[13]["cust_tier"] is None


def test_shipping_report_needs_the_sales_feed_only(spark, tmp_path):
    lines = [("S1", "P", 1, 20240101, 20240105, 20240104, 5.0, 1, 5.0),
             ("S2", "P", 2, 20240102, 20240104, 20240110, 5.0, 1, 5.0),
             ("S3", "P", 3, None, 20240104, 20240110, 5.0, 1, 5.0)]
    spark.createDataFrame(lines, FEED_SCHEMAS["crm_sales_details"]).write.parquet(
        str(tmp_path / "crm_sales_details.parquet"))
    report = reports.run_shipping_lead_times(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in report] == [(2024, 2, 3.0, 4, 1, 0)]


def test_customer_summary_of_many_customers_does_not_pass_through_the_driver(spark):
    dim = spark.range(1, 600_001).select(F.col("id").alias("customer_key"), (F.col("id") + 7).alias("customer_id"))
    fact = spark.createDataFrame(
        [(1, "2024-01-02", "A", 2, 5.0), (1, "2024-01-01", "A", 1, 4.0), (600_000, None, "B", 1, 1.0),
         (None, "2024-01-01", "C", 1, 9.0)],
        "customer_key long, day string, order_number string, quantity int, sales_amount double"
    ).withColumn("order_date", F.to_date("day"))
    summary = reports.customer_lifetime_summary(fact, dim)
    rows = sorted(map(tuple, summary.collect()))
    assert "Broadcast" not in summary._jdf.queryExecution().executedPlan().toString()
    assert rows == [(8, date(2024, 1, 1), date(2024, 1, 2), 1, 2, 3, 9.0), (600_007, None, None, 1, 1, 1, 1.0)]
