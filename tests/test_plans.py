"""Physical plan checks: built-in expressions only, pushed-down marks, no single-task numbering."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.operators.keys import assign_dense_keys
from starforge.plans.emissions import reports as em
from starforge.plans.orders.load import Batch, after_mark, batch_rows
from starforge.plans.warehouse import build, checks, reports
from starforge.plans.warehouse.build import cleanse_customers
from starforge.sources import read_feed
from tests.conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                    "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_use_no_python_udfs(spark):
    src = data_dir("sf0.001")
    jobs = [reports.run_sales_by_country, reports.run_top_products, reports.run_customer_tiers,
            reports.run_daily_sales_anomalies, checks.run_sales_repair_audit,
            build.run_gold_fact_sales, em.run_emissions_top_share,
            em.run_emissions_population_regression]
    for job in jobs:
        text = plan_text(job(spark, src))
        assert not any(op in text for op in PYTHON_OPERATORS), job.__name__


def test_latest_row_is_limited_before_the_shuffle(spark):
    df = cleanse_customers(read_feed(spark, data_dir("sf0.001"), "crm_cust_info"))
    text = plan_text(df)
    first_limit = text.rfind("WindowGroupLimit")
    exchange = text.rfind("Exchange")
    assert first_limit > exchange, "expected a partial WindowGroupLimit below the exchange"


def test_batch_filters_reach_the_scan(spark):
    feed = read_feed(spark, data_dir("sf0.001"), "order_feed")
    batch = Batch(dt.date(2023, 5, 1), dt.datetime(2023, 5, 31, tzinfo=dt.timezone.utc))
    text = plan_text(after_mark(batch_rows(feed, batch), dt.date(2023, 4, 28)))
    pushed = text[text.index("PushedFilters"):].split("]")[0]
    assert "OrderDate" in pushed and "landed_at" in pushed


def test_distributed_numbering_has_no_single_partition_exchange(spark):
    df = spark.range(1000).select((F.col("id") % 17).alias("a"), F.col("id").alias("b"))
    keyed = assign_dense_keys(df, [F.col("a"), F.col("b")], "k")
    assert "SinglePartition" not in plan_text(keyed)
    assert keyed.agg(F.max("k")).first()[0] == 1000
