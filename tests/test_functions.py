"""Edge rows of the cleansing rules and the operators."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.functions import (COUNTRY_SYNONYMS, GENDER_SYNONYMS, MARITAL_STATUS_CODES,
                                 band_values, category_id, decode_codes, decode_synonyms,
                                 net_amount, normalize_values, null_after, parse_grouped_number,
                                 parse_int_date, prefer_source, product_number, repair_amount,
                                 repair_price, strip_prefix)
from starforge.operators.keys import assign_dense_keys
from starforge.operators.windows import trailing_window
from starforge.plans.emissions.reports import emissions_top_share, parse_emissions
from starforge.plans.warehouse.build import cleanse_customers, cleanse_products


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("amount,qty,price,exp_amount,exp_price", [
    (20.0, 2, 10.0, 20.0, 10.0),
    (None, 2, 10.0, 20.0, 10.0),
    (25.0, 2, 10.0, 20.0, 10.0),
    (20.0, 2, None, 20.0, 10.0),
    (20.0, 2, -10.0, 20.0, 10.0),
    (50.0, 2, -10.0, 20.0, 25.0),
    (None, 2, -10.0, 20.0, None),
    (20.0, 2, 0.0, 0.0, 10.0),
    (-5.0, 2, None, None, -2.5),
    (20.0, 0, None, 20.0, None),
])
def test_amount_and_price_repair(spark, amount, qty, price, exp_amount, exp_price):
    df = spark.createDataFrame([(amount, qty, price)], "a double, q int, p double")
    row = df.select(repair_amount("a", "q", "p"), repair_price("a", "q", "p")).first()
    assert (row[0], row[1]) == (exp_amount, exp_price)


def test_code_rules(spark):
    assert one_col(spark, [" s ", "Single", "", None, "m"],
                   lambda c: decode_codes(c, MARITAL_STATUS_CODES)) == \
        ["Single", "Unknown", "Unknown", "Unknown", "Married"]
    assert one_col(spark, ["female ", "m", None, "X"],
                   lambda c: decode_synonyms(c, GENDER_SYNONYMS)) == \
        ["Female", "Male", "Unknown", "Unknown"]
    assert one_col(spark, [" USA", "de", " ", None, "DE", "Deutschland"],
                   lambda c: normalize_values(c, COUNTRY_SYNONYMS)) == \
        ["United States", "de", "Unknown", "Unknown", "Germany", "Deutschland"]
    assert one_col(spark, ["AB-CD-X-1", "AB"], category_id) == ["AB_CD", "AB"]
    assert one_col(spark, ["AB-CD-X-1", "AB"], product_number) == ["X-1", ""]
    assert one_col(spark, ["NASNAS1", "nas1", None], lambda c: strip_prefix(c, "NAS")) == \
        ["NAS1", "nas1", None]


def test_dates_and_numbers(spark):
    assert one_col(spark, [20240229, 0, 1234, None, 20230229, -2024010],
                   parse_int_date, "int") == [dt.date(2024, 2, 29), None, None, None, None, None]
    today = dt.date(2025, 1, 1)
    assert one_col(spark, [today, today + dt.timedelta(days=1), dt.date(1800, 1, 1)],
                   lambda c: null_after(c, today), "date") == [today, None, dt.date(1800, 1, 1)]
    assert one_col(spark, ["1,234.5", "", "n/a", None, " 12 ", "0"], parse_grouped_number) == \
        [1234.5, None, None, None, 12.0, 0.0]
    df = spark.createDataFrame([("Male", "Female"), ("Unknown", "Female"), ("Unknown", None)],
                               "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == ["Male", "Female", "Unknown"]
    df = spark.createDataFrame([(200.0, 3, 25.0), (200.0, 3, None)], "p double, q int, d double")
    assert [r[0] for r in df.select(net_amount("p", "q", "d")).collect()] == [450.0, None]
    q = F.col("v")
    tiers = [(q > 40, "Tier-1"), (q >= 20, "Tier-2"), (q < 20, "Tier-3")]
    assert one_col(spark, [19, 20, 40, 41, None], lambda c: band_values(c, tiers), "bigint") == \
        ["Tier-3", "Tier-2", "Tier-2", "Tier-1", None]


def test_latest_customer_row_and_end_dates(spark):
    raw = spark.createDataFrame(
        [(1, "K1", "a", "b", "S", "F", dt.date(2024, 1, 1)),
         (1, "K1", "new", "b", "S", "F", dt.date(2024, 2, 1)),
         (1, "K1", "z", "b", "S", "F", None),
         (None, "K0", "x", "y", "M", "M", dt.date(2024, 1, 1))],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date")
    rows = cleanse_customers(raw).collect()
    assert [(r["cst_id"], r["cst_firstname"]) for r in rows] == [(1, "new")]
    products = spark.createDataFrame(
        [(1, "AB-CD-P1", "n", None, "m", dt.date(2023, 1, 1), None),
         (2, "AB-CD-P1", "n", 2.0, "r ", dt.date(2024, 3, 1), dt.date(2000, 1, 1))],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost double, prd_line string, "
        "prd_start_dt date, prd_end_dt date")
    out = sorted((r["prd_id"], r["prd_end_dt"], r["prd_cost"], r["prd_line"])
                 for r in cleanse_products(products).collect())
    assert out == [(1, dt.date(2024, 2, 29), 0.0, "Mountain"), (2, None, 2.0, "Road")]


def test_dense_keys_equal_row_number(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"n{i % 11}", float(i % 3)) for i in range(500)]
    rows += rows[:40]  # exact repeats
    df = spark.createDataFrame(rows, "a int, b string, c double").repartition(6)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    got = sorted(tuple(r) for r in assign_dense_keys(df, order, "k", offset=10).collect())
    expected = sorted(tuple(r) for r in df.select(
        (F.row_number().over(Window.orderBy(*order)) + 10).alias("k"), "a", "b", "c").collect())
    assert got == expected


def test_end_dates_of_many_rows_without_a_key(spark):
    from starforge.operators.versions import derive_end_dates

    first = dt.date(2020, 1, 1)
    rows = [(None, first + dt.timedelta(days=i)) for i in range(400)] + [("P", first), ("P", dt.date(2021, 1, 1))]
    df = spark.createDataFrame(rows, "k string, s date").withColumn("e", F.lit(None).cast("date")).repartition(5)
    out = derive_end_dates(df, ["k"], "s", "e", [F.col("s")])
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()
    ends = {(r["k"], r["s"]): r["e"] for r in out.collect()}
    last = first + dt.timedelta(days=399)
    assert ends == {**{(None, d): d if d < last else None for _, d in rows[:400]},
                    ("P", first): dt.date(2020, 12, 31), ("P", dt.date(2021, 1, 1)): None}


def test_trailing_window_counts_calendar_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 1, 5), 2.0),
                                (dt.date(2024, 1, 8), None), (dt.date(2024, 1, 9), 4.0)],
                               "d date, v double")
    out = {r["d"]: r["s"] for r in
           trailing_window(df, "d", "v", 7, True, {"s": F.sum}).collect()}
    assert out == {dt.date(2024, 1, 1): 1.0, dt.date(2024, 1, 5): 3.0,
                   dt.date(2024, 1, 8): 2.0, dt.date(2024, 1, 9): 6.0}


def test_top_share_example(spark):
    rows = [(f"S{i:02d}", "1", None, None, None, str(i)) for i in range(1, 13)]
    raw = spark.createDataFrame(rows, "county_state_name string, state_abbr string, population string, "
                                      "latitude double, longitude double, ghg_emissions_mtons_co2e string")
    raw = raw.withColumn("state_abbr", F.col("county_state_name"))
    share = emissions_top_share(parse_emissions(raw)).first()[0]
    assert share == pytest.approx(75 / 78 * 100)
    few = emissions_top_share(parse_emissions(raw.limit(4))).first()[0]
    assert few == pytest.approx(100.0)


def test_shuffled_dimension_join_equals_broadcast(spark):
    from starforge.operators.joins import left_join_dimension

    fact = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (2, "c"), (9, "d")],
                                 "k int, v string")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux"), (None, "none")],
                                "id int, name string")
    small = left_join_dimension(fact, dim, "k", "id", ["name"])
    large = left_join_dimension(fact, dim, "k", "id", ["name"], row_limit=0)
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)
    assert large.count() == 6 and large.where("k IS NULL AND name IS NULL").count() == 2


def test_large_dimensions_do_not_pass_through_the_driver(spark):
    from starforge.operators.joins import inner_join_dimension, left_join_dimension

    # Spark itself would broadcast this dimension, which it takes for small.
    dim = spark.range(600_000).select("id", (F.col("id") * 2).alias("customer_key"))
    fact = spark.createDataFrame([(1,), (599_999,), (600_000,), (None,)], "id long")
    left = left_join_dimension(fact, dim, "id", "id", ["customer_key"])
    known = left_join_dimension(fact, dim, "id", "id", ["customer_key"], known_rows=600_000)
    inner = inner_join_dimension(fact, dim, "id")
    for joined, rows in ((left, 4), (known, 4), (inner, 2)):
        found = joined.collect()
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
        assert len(found) == rows
        assert {r["id"]: r["customer_key"] for r in found if r["customer_key"]} == {1: 2, 599_999: 1_199_998}


def test_emissions_ingest_counts_unreadable_rows(spark, tmp_path):
    from starforge.plans.emissions.reports import ingest_emissions
    from starforge.sources import TableStore

    # Made-up county rows: one clean, one with an unreadable population, one with NULLs.
    rows = [("A, X", "XX", "1,000", 1.0, 2.0, "2,500.5"), ("B, X", "XX", "n/a", None, None, "7"),
            ("C, X", "XX", None, None, None, None)]
    src = tmp_path / "src"
    spark.createDataFrame(rows, "county_state_name string, state_abbr string, population string, "
                                "latitude double, longitude double, ghg_emissions_mtons_co2e string"
                          ).write.parquet(str(src / "emissions_data.parquet"))
    store = TableStore(spark, str(tmp_path / "out"), register=False)
    table, n, failed = ingest_emissions(spark, str(src), store)
    assert (n, failed) == (3, 1)
    assert sorted((r["population_value"], r["emissions_value"]) for r in table.collect()
                  if r["population_value"] is not None) == [(1000.0, 2500.5)]


def test_only_decimal_text_is_a_number(spark):
    texts = ["NaN", "Infinity", "12d", "7f", "0x1p3", "", None, "1,234.5", " -7 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in df.select(parse_grouped_number("t")).collect()]
    assert found == [None] * 7 + [1234.5, -7.0]
