"""The type-2 product dimension and the order fact against a step-by-step replay."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge.plans.orders.catchup import catch_up_load
from starforge.plans.orders.load import (Batch, OrderWarehouse, feed_batches, report_frame,
                                         run_incremental_load)
from starforge.plans.orders.reports import scd2_integrity_check
from starforge.session import new_run_folder
from starforge.sources import read_feed
from starforge.sources.tables import list_files
from tests.conftest import data_dir
from tests.replay import replay


def _dim_rows(df):
    return sorted((r["Product_SK"], r["ProductId"], r["Category"], r["SubCategory"], r["is_current"],
                   r["start_date"], r["end_date"]) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catch_up_matches_replay(spark, folder):
    src = data_dir(folder)
    feed = pd.read_parquet(f"{src}/order_feed.parquet")
    dim, facts = replay(feed)
    wh = catch_up_load(spark, src)
    expected = sorted((d["Product_SK"], d["ProductId"], d["Category"], d["SubCategory"],
                       d["is_current"], d["start_date"], d["end_date"]) for d in dim)
    assert _dim_rows(wh.dimension()) == expected
    got_facts = sorted(((r["OrderId"], r["Product_SK"]) for r in wh.fact().collect()),
                       key=lambda t: (t[0] is None, t[0] or "", t[1] is None, t[1] or 0))
    exp_facts = sorted(facts, key=lambda t: (t[0] is None, t[0] or "", t[1] is None, t[1] or 0))
    assert got_facts == exp_facts
    assert scd2_integrity_check(wh.dimension()).count() == 0


def test_batch_runner_matches_catch_up(spark):
    src = data_dir("sf0.001")
    runner, reports = run_incremental_load(spark, src)
    catch_up = catch_up_load(spark, src)
    for name in ("bronze", "silver", "fact", "dimension"):
        a, b = getattr(runner, name)(), getattr(catch_up, name)()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert sum(r.fact_rows for r in reports) == catch_up.fact().count()


# Hand-made order rows: each step is one landing month; products A..E, categories x, y, z.
STEPS = [
    [("A", "x", "p", 1), ("B", "y", "q", 1)],
    [("A", "x", "r", 2), ("B", "y", "q", 2), ("C", "z", None, 2)],
    None,                       # replay of the previous batch
    [("D", "x", "p", 0)],       # dated on the mark: never loaded
    [("C", "z", "s", 3)],       # NULL -> value alone is no change
    [("A", "x", "p", 4)],
    [("E", "x", "p", 5), ("E", "x", "q", 6)],
]


def _feed(spark):
    rows, order_id = [], 1
    for i, step in enumerate(STEPS):
        if step is None:
            continue
        landed = dt.datetime(2024, i + 1, 10, 12, tzinfo=dt.timezone.utc)
        for pid, cat, sub, day in step:
            order_date = dt.date(2024, 1, 1) + dt.timedelta(days=40 * i + day) if day else \
                dt.date(2024, 1, 1) + dt.timedelta(days=40 * (i - 2) + 2)
            rows.append((order_id, order_date, pid, cat, sub, landed))
            order_id += 1
    pdf = pd.DataFrame(rows, columns=["OrderId", "OrderDate", "ProductId", "Category",
                                      "SubCategory", "landed_at"])
    full = spark.createDataFrame(pdf).selectExpr(
        "CAST(OrderId AS BIGINT) AS OrderId", "OrderDate", "'Std' AS ShipMode", "'C' AS Segment",
        "'US' AS Country", "'X' AS City", "'S' AS State", "1 AS PostalCode", "'R' AS Region",
        "Category", "SubCategory", "ProductId", "1.0 AS CostPrice", "2.0 AS ListPrice",
        "1 AS Quantity", "0.0 AS DiscountPercent", "'f' AS source_file", "landed_at")
    return full


def test_scd2_sequence(spark):
    feed = _feed(spark)
    wh = OrderWarehouse(spark, new_run_folder(spark, "scd2-seq"))
    batches = [Batch(dt.date(2024, i + 1, 1), dt.datetime(2024, i + 1, 10, 12, tzinfo=dt.timezone.utc))
               for i in range(len(STEPS))]
    batches[2] = batches[1]
    for b in batches:
        wh.run_batch(feed, b)
    dim = {r["Product_SK"]: r for r in wh.dimension().collect()}
    assert sorted(dim) == [1, 2, 3, 4, 5, 6]

    def day(i):
        return dt.date(2024, i + 1, 10)

    assert (dim[1]["ProductId"], dim[1]["is_current"], dim[1]["end_date"]) == ("A", "N", day(1))
    assert (dim[3]["ProductId"], dim[3]["SubCategory"], dim[3]["is_current"], dim[3]["end_date"]) == \
        ("A", "r", "N", day(5))
    assert (dim[5]["ProductId"], dim[5]["SubCategory"], dim[5]["is_current"]) == ("A", "p", "Y")
    assert (dim[4]["ProductId"], dim[4]["SubCategory"], dim[4]["is_current"]) == ("C", None, "Y")
    assert (dim[6]["ProductId"], dim[6]["SubCategory"]) == ("E", "q")
    assert dim[2]["is_current"] == "Y"
    keys = {r["OrderId"]: r["Product_SK"] for r in wh.fact().collect()}
    assert [keys[k] for k in sorted(keys, key=int)] == [1, 2, 3, 2, 4, 4, 5, 6, 6]
    assert scd2_integrity_check(wh.dimension()).count() == 0


def test_a_batch_leaves_earlier_files_alone(spark):
    feed = _feed(spark)
    wh = OrderWarehouse(spark, new_run_folder(spark, "appends"))
    batches = feed_batches(feed)[:2]
    wh.run_batch(feed, batches[0])
    before = {name: list_files(spark, wh.path(name)) for name in wh.TABLES.values()}
    wh.run_batch(feed, batches[1])
    for name, files in before.items():
        after = list_files(spark, wh.path(name))
        assert set(files) < set(after), name
    assert wh.done_loads("dim") == [b.landed_until for b in batches]


def test_stopped_run_resumes_to_same_tables(spark):
    feed = _feed(spark)
    batches = [Batch(dt.date(2024, i + 1, 1), dt.datetime(2024, i + 1, 10, 12, tzinfo=dt.timezone.utc))
               for i in (0, 1, 3, 4, 5, 6)]
    whole = OrderWarehouse(spark, new_run_folder(spark, "whole"))
    whole.run(feed, batches)
    root = new_run_folder(spark, "stopped")
    first = OrderWarehouse(spark, root)
    first.run(feed, batches[:2])
    first.load_bronze(feed, batches[2])
    first.load_silver(batches[2])
    first.load_dimension(batches[2])
    resumed = OrderWarehouse(spark, root)
    reports = resumed.run(feed, batches)
    assert reports[0].bronze_rows == 0 and reports[1].fact_rows == 0
    for name in ("bronze", "silver", "fact", "dimension"):
        a, b = getattr(whole, name)(), getattr(resumed, name)()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    again = resumed.run(feed, batches)
    assert all(r.bronze_rows == r.silver_rows == r.fact_rows == r.dim_inserted == 0 for r in again)


def test_each_batch_reads_its_own_month_only(spark):
    feed, read = _feed(spark), {}

    class Recording(OrderWarehouse):
        def load_bronze(self, landed, batch):
            read[batch.month] = landed.count()
            return super().load_bronze(landed, batch)

    Recording(spark, new_run_folder(spark, "months")).run(feed)
    landed = {r["m"]: r["count"] for r in feed.groupBy(F.trunc("landed_at", "month").alias("m")).count().collect()}
    assert len(read) > 2 and read == landed


def test_month_loaded_before_and_after_its_end(spark):
    src = data_dir("sf0.001")
    rows = pd.read_parquet(f"{src}/order_feed.parquet")
    landed = pd.to_datetime(rows["landed_at"], utc=True)
    third = sorted(landed.dt.strftime("%Y-%m").unique())[2]
    end = pd.Timestamp(f"{third}-01", tz="UTC") + pd.DateOffset(months=2)
    middle = landed[landed < pd.Timestamp(f"{third}-16", tz="UTC")].max()
    dim, facts = replay(rows[landed < end], loads=(middle,))

    feed = read_feed(spark, src, "order_feed").where(F.col("landed_at") < F.lit(end.to_pydatetime()))
    root = new_run_folder(spark, "two-loads")
    first = OrderWarehouse(spark, root).run(feed.where(F.col("landed_at") <= F.lit(middle.to_pydatetime())))
    second = OrderWarehouse(spark, root).run(feed)
    assert first[-1].batch_month == second[0].batch_month and second[0].bronze_rows > 0
    wh = OrderWarehouse(spark, root)
    assert _dim_rows(wh.dimension()) == sorted(
        (d["Product_SK"], d["ProductId"], d["Category"], d["SubCategory"], d["is_current"],
         d["start_date"], d["end_date"]) for d in dim)
    order = lambda t: (t[0] or "", t[1] or 0)
    assert sorted(((r["OrderId"], r["Product_SK"]) for r in wh.fact().collect()), key=order) == \
        sorted(facts, key=order)
    assert wh.bronze().count() == wh.silver().count() == len(facts)
    assert wh.run(feed) == []
    assert report_frame(spark, first + second).count() == 4


def test_pipeline_keeps_order_and_stops_on_failure():
    from starforge.plans.orders.load import _run_pipeline

    seen = []

    def first(i, item):
        seen.append(("a", item))

    def second(i, item):
        assert ("a", item) in seen
        seen.append(("b", item))

    _run_pipeline([first, second], [1, 2, 3])
    assert [x for x in seen if x[0] == "b"] == [("b", 1), ("b", 2), ("b", 3)]

    def failing(i, item):
        if item == 2:
            raise RuntimeError("stop")

    done = []
    with pytest.raises(RuntimeError):
        _run_pipeline([failing, lambda i, item: done.append(item)], [1, 2, 3])
    assert done in ([], [1])  # never the failed item or anything after it
