"""Approximate queries within their error bounds, and dimension reports against a replay."""

import datetime as dt
import math

import pandas as pd

from starforge.plans.orders import reports as orders
from starforge.plans.warehouse import reports as sales
from tests.compare import duck
from tests.conftest import data_dir
from tests.replay import replay

SRC = data_dir("sf0.01")


def test_approx_counters_within_bounds(spark):
    exact = sales.run_sales_kpis(spark, SRC).first()
    approx = sales.run_approx_sales_kpis(spark, SRC).first()
    assert abs(approx["approx_total_orders"] - exact["total_orders"]) <= 0.03 * exact["total_orders"]
    assert approx["total_qty"] == exact["total_qty"]
    by_country = {r["country"]: r for r in sales.run_sales_by_country(spark, SRC).collect()}
    for r in sales.run_approx_distinct_customers_by_country(spark, SRC).collect():
        truth = by_country[r["country"]]
        bound = 2 if truth["total_customers"] < 40 else 0.05 * truth["total_customers"]
        assert abs(r["approx_customers"] - truth["total_customers"]) <= bound
        assert r["number_of_orders"] == truth["number_of_orders"]


def test_quantiles_within_rank_tolerance(spark):
    silver = orders.run_incremental_silver(spark, SRC).where("Final_Price IS NOT NULL")
    values: dict = {}
    for r in silver.select("Segment", "Final_Price").collect():
        values.setdefault(r["Segment"], []).append(r["Final_Price"])
    for r in orders.run_approx_order_value_quantiles(spark, SRC).collect():
        vals = sorted(values[r["Segment"]])
        n = len(vals)
        assert r["row_count"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark):
    con = duck(SRC)
    n = con.sql("SELECT count(*) FROM crm_sales_details").fetchall()[0][0]
    counts = dict(con.sql("SELECT sls_prd_key, count(*) FROM crm_sales_details "
                          "WHERE sls_prd_key IS NOT NULL GROUP BY 1").fetchall())
    got = {r["sls_prd_key"]: r["line_count"] for r in sales.run_approx_top_products_by_lines(spark, SRC).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(c - counts[k]) <= 0.001 * n for k, c in got.items())
    assert "RB-X7Q2Z-52" in got


def test_dimension_reports_against_replay(spark):
    feed = pd.read_parquet(f"{SRC}/order_feed.parquet")
    dim, facts = replay(feed)
    current = {d["Product_SK"] for d in dim if d["is_current"] == "Y"}
    snap = {r["Product_SK"] for r in orders.run_current_product_snapshot(spark, SRC).collect()}
    assert snap == current
    changed = {d["ProductId"] for d in dim if d["ProductId"] is not None
               and sum(1 for e in dim if e["ProductId"] == d["ProductId"]) >= 2}
    hist = orders.run_product_version_history(spark, SRC).collect()
    assert {r["ProductId"] for r in hist} == changed
    for pid in changed:
        rows = sorted((r for r in hist if r["ProductId"] == pid), key=lambda r: r["Product_SK"])
        assert [r["version_no"] for r in rows] == list(range(1, len(rows) + 1))
        assert rows[-1]["is_current"] == "Y" and all(r["is_current"] == "N" for r in rows[:-1])
    day = dt.date(2024, 1, 1)
    as_of = {r["Product_SK"] for r in orders.run_dimension_as_of(spark, SRC).collect()}
    assert as_of == {d["Product_SK"] for d in dim if d["start_date"] <= day < d["end_date"]}
    latest = [r["Product_SK"] for r in orders.run_latest_dimension_rows(spark, SRC).collect()]
    assert latest == sorted((d["Product_SK"] for d in dim), reverse=True)[:5]
    by_attr = {r["Product_SK"] for r in orders.run_product_versions_by_attribute(spark, SRC).collect()}
    assert by_attr == {d["Product_SK"] for d in dim
                       if d["Category"] == "Outdoor" or d["SubCategory"] == "Audio"}
    hot = min(d["Product_SK"] for d in dim if d["ProductId"] == "ELE-PH-99000001")
    n_hot = sum(1 for _, sk in facts if sk == hot)
    assert orders.run_facts_for_product_key(spark, SRC).count() == n_hot
    assert orders.run_scd2_integrity_check(spark, SRC).count() == 0


def test_current_version_totals_against_replay(spark):
    feed = pd.read_parquet(f"{SRC}/order_feed.parquet")
    dim, _ = replay(feed)
    current = {d["Product_SK"]: d["Category"] for d in dim if d["is_current"] == "Y"}
    fact = orders.run_incremental_fact(spark, SRC).select("Product_SK", "ListPrice", "Final_Price").collect()
    expected: dict = {}
    for r in fact:
        if r["Product_SK"] in current and r["ListPrice"] is not None:
            cat = current[r["Product_SK"]]
            expected[cat] = expected.get(cat, 0.0) + r["ListPrice"]
    gold = {r["Category"]: r["Final"] for r in orders.run_category_list_price_gold(spark, SRC).collect()}
    assert set(gold) >= set(expected)
    for cat, total in expected.items():
        assert abs(gold[cat] - round(total)) <= 1
    rec = {r["Category"]: r for r in orders.run_layer_totals_reconciliation(spark, SRC).collect()}
    silver = {r["Category"]: r["Final"] for r in orders.run_category_list_price_silver(spark, SRC).collect()}
    for cat, r in rec.items():
        assert r["gold_total"] == gold.get(cat) and r["silver_total"] == silver.get(cat)
        if r["gold_total"] is not None and r["silver_total"] is not None:
            assert r["difference"] == r["silver_total"] - r["gold_total"]
    bound = orders.run_orders_with_product_version(spark, SRC)
    assert bound.count() == sum(1 for r in fact if r["Product_SK"] is not None)


def test_quantity_by_country_on_the_natural_key(spark):
    from starforge.plans.warehouse import sql as ref
    from starforge.plans.warehouse.build import built_warehouse
    from tests.compare import assert_same

    src = data_dir("sf0.001")
    store = built_warehouse(spark, src)
    df = sales.quantity_by_country(store.read("gold", "gold_fact_sales"),
                                   store.read("gold", "dim_customers"), dim_key="customer_id")
    sql = ref.QUANTITY_BY_COUNTRY_SQL.replace("f.customer_key = c.customer_key",
                                              "f.customer_key = c.customer_id")
    assert_same(df, duck(src), sql)


def test_dimension_changes_match_the_batch_report(spark):
    src = data_dir("sf0.001")
    run = {r["batch_month"]: r for r in orders.run_incremental_run(spark, src).collect()}
    changes = {r["batch_month"]: r for r in orders.run_dimension_version_changes(spark, src).collect()}
    for month, r in run.items():
        c = changes.get(month)
        assert (c["versions_inserted"] if c else 0) == r["dim_inserted"]
        assert (c["versions_expired"] if c else 0) == r["dim_expired"]
    assert set(changes) <= set(run)


def test_catch_up_load_counts(spark):
    src = data_dir("sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in orders.run_order_catch_up_load(spark, src).collect()}
    con = duck(src)
    from starforge.plans.orders import sql as orders_sql
    expected = dict((t, n) for _, t, n in con.sql(orders_sql.ORDER_CATCH_UP_LOAD_SQL).fetchall())
    assert {k: v for k, v in counts.items() if k in expected} == expected
    assert counts["dim_product"] == orders.run_scd2_product_dimension(spark, src).count()


def test_skipped_rows_complete_the_feed(spark):
    src = data_dir("sf0.001")
    feed_rows = duck(src).sql("SELECT count(*) FROM order_feed").fetchall()[0][0]
    bronze = orders.run_incremental_bronze(spark, src).count()
    skipped = orders.run_orders_skipped_by_mark(spark, src).count()
    assert feed_rows == bronze + skipped
