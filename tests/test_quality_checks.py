"""Each quality check finds planted faults and passes clean data."""

import datetime as dt

from starforge.operators.scd2 import scd2_stage
from starforge.plans.orders.reports import scd2_integrity_check
from starforge.plans.warehouse import checks
from starforge.plans.warehouse.build import built_warehouse
from tests.conftest import data_dir

OPEN = dt.date(3000, 1, 1)


def test_customer_checks_pass_on_silver(spark):
    store = built_warehouse(spark, data_dir("sf0.001"))
    silver = store.read("silver", "silver_customers")
    assert checks.customer_key_violations(silver).count() == 0
    assert checks.untrimmed_names(silver).count() == 0
    pairs = {(r["cst_gndr"], r["cst_marital_status"]) for r in checks.customer_code_domain(silver).collect()}
    assert all(g in ("Female", "Male", "Unknown") and m in ("Single", "Married", "Unknown") for g, m in pairs)


def test_customer_checks_find_planted_faults(spark):
    # Made-up customer rows with a repeated id, a NULL id and padded names.
    raw = spark.createDataFrame(
        [(1, "K1", " Ann", "Lee"), (1, "K1", "Ann", "Lee "), (None, "K2", "Bo", "Ma"), (3, "K3", "Cy", "Do")],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string")
    got = {(r["cst_id"], r["row_count"]) for r in checks.customer_key_violations(raw).collect()}
    assert got == {(1, 2), (None, 1)}
    assert {(r["column_name"], r["value"]) for r in checks.untrimmed_names(raw).collect()} == \
        {("cst_firstname", " Ann"), ("cst_lastname", "Lee ")}


def test_scd2_integrity_finds_each_violation(spark):
    d = dt.date
    # A deliberately broken dimension: every rule is violated once.
    rows = [
        (1, "A", "x", "p", "N", d(2024, 1, 1), d(2024, 2, 1)),
        (2, "A", "x", "q", "Y", d(2024, 3, 1), OPEN),        # gap: key 1 ends 02-01, key 2 starts 03-01
        (3, "B", "x", "p", "Y", d(2024, 1, 1), OPEN),
        (4, "B", "x", "q", "Y", d(2024, 2, 1), d(2025, 1, 1)),  # many_current, open_end
        (5, "C", "x", "p", "N", d(2024, 5, 1), d(2024, 4, 1)),  # no_current, bad_interval, gap
        (5, "D", "x", "p", "Y", d(2024, 1, 1), OPEN),        # duplicate_key
        (6, None, "x", "p", "Y", d(2024, 1, 1), d(2020, 1, 1)),  # NULL product ids are exempt
    ]
    dim = spark.createDataFrame(rows, "Product_SK bigint, ProductId string, Category string, "
                                      "SubCategory string, is_current string, start_date date, end_date date")
    found = sorted((r["rule"], r["ProductId"], r["Product_SK"]) for r in scd2_integrity_check(dim).collect())
    assert found == sorted([
        ("gap", "A", 1), ("many_current", "B", None), ("open_end", "B", 4), ("no_current", "C", None),
        ("bad_interval", "C", 5), ("gap", "C", 5), ("duplicate_key", None, 5)])


def test_stage_keep_all(spark):
    from pyspark.sql import functions as F

    batch = spark.createDataFrame([("E", "x", "p", 1), ("E", "x", "q", 2), ("E", "x", "q", 3)],
                                  "ProductId string, Category string, SubCategory string, OrderId int")
    latest = scd2_stage(batch, "ProductId", ["Category", "SubCategory"], [F.col("OrderId").desc()])
    assert [tuple(r) for r in latest.collect()] == [("E", "x", "q")]
    every = scd2_stage(batch, "ProductId", ["Category", "SubCategory"], [], on_conflict="keep_all")
    assert sorted(tuple(r) for r in every.collect()) == [("E", "x", "p"), ("E", "x", "q")]
