"""Streaming jobs: a restarted stream picks up new landing files without double counting."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.sources import ORDER_COLUMNS
from starforge.streaming.orders import (DAILY_SCHEMA, KEPT_VERSIONS, VersionedTable, order_feed_stream,
                                        orders_table, upsert_orders, write_daily_net_sales)


def _landing_file(spark, folder, name, rows, landed):
    df = spark.createDataFrame(rows, "OrderId bigint, OrderDate date, Quantity int, ListPrice double")
    full = df.select(
        "OrderId", "OrderDate", F.lit("Std").alias("ShipMode"), F.lit("C").alias("Segment"),
        F.lit("US").alias("Country"), F.lit("X").alias("City"), F.lit("S").alias("State"),
        F.lit(1).alias("PostalCode"), F.lit("R").alias("Region"), F.lit("c").alias("Category"),
        F.lit("s").alias("SubCategory"), F.lit("P1").alias("ProductId"),
        F.lit(1.0).alias("CostPrice"), "ListPrice", "Quantity",
        F.lit(10.0).alias("DiscountPercent"), F.lit(name).alias("source_file"),
        F.lit(landed).cast("timestamp").alias("landed_at"))
    full.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_restarted_streams_resume(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(base, "landing")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    _landing_file(spark, landing, "f1", [(1, d1, 1, 10.0), (2, d1, 2, 5.0), (None, d1, 1, 1.0)],
                  "2024-01-02 01:00:00")
    orders, quarantine = os.path.join(base, "orders"), os.path.join(base, "quarantine")
    daily = os.path.join(base, "daily")

    def run_both():
        upsert_orders(order_feed_stream(spark, landing + "/*"), orders, quarantine,
                      os.path.join(base, "ck1")).awaitTermination()
        write_daily_net_sales(order_feed_stream(spark, landing + "/*"), daily,
                              os.path.join(base, "ck2")).awaitTermination()

    run_both()
    # The second file corrects order 2 and adds order 3.
    _landing_file(spark, landing, "f2", [(2, d1, 7, 5.0), (3, d2, 1, 20.0)], "2024-01-03 01:00:00")
    run_both()
    run_both()  # nothing new: no change

    table = {r["OrderId"]: r for r in orders_table(spark, orders).read().collect()}
    assert sorted(table) == [1, 2, 3]
    assert table[2]["Quantity"] == 7 and table[2]["source_file"] == "f2"
    assert len(table[1]) == len(ORDER_COLUMNS) + 2
    totals = {(r["OrderDate"], r["Region"]): r for r in
              VersionedTable(spark, daily, DAILY_SCHEMA).read().collect()}
    assert totals[(d1, "R")]["row_count"] == 4
    assert totals[(d1, "R")]["gross_sales"] == 10.0 + 10.0 + 1.0 + 35.0
    assert totals[(d2, "R")]["row_count"] == 1
    assert spark.read.parquet(quarantine).count() == 1


def test_monthly_landing_files_stream_like_the_batch_load(spark):
    from starforge.plans.orders.catchup import catch_up_load
    from starforge.plans.orders.load import DIM_COLUMNS, feed_batches, landing_month
    from starforge.plans.orders import sql as orders_sql
    from starforge.sources import read_feed
    from starforge.streaming.orders import maintain_product_dimension
    from tests.compare import assert_same, duck
    from tests.conftest import data_dir

    src = data_dir("sf0.001")
    feed = read_feed(spark, src, "order_feed")
    base = tempfile.mkdtemp(prefix="stream-months-")
    landing = os.path.join(base, "landing")
    for b in feed_batches(feed):  # one landed file per month, written oldest first
        (feed.where(landing_month("landed_at") == F.lit(b.month)).coalesce(1)
         .write.parquet(os.path.join(landing, b.month.isoformat())))
    files = landing + "/*/*.parquet"

    orders, daily, dim = (os.path.join(base, n) for n in ("orders", "daily", "dim"))
    upsert_orders(order_feed_stream(spark, files, 1), orders, os.path.join(base, "q"),
                  os.path.join(base, "ck1")).awaitTermination()
    write_daily_net_sales(order_feed_stream(spark, files, 1), daily,
                          os.path.join(base, "ck2")).awaitTermination()
    maintain_product_dimension(order_feed_stream(spark, files, 1), dim,
                               os.path.join(base, "ck3")).awaitTermination()

    con = duck(src)
    assert_same(orders_table(spark, orders).read(), con, orders_sql.ORDER_FEED_UPSERT_STREAM_SQL)
    assert_same(VersionedTable(spark, daily, DAILY_SCHEMA).read(), con,
                orders_sql.STREAMING_DAILY_NET_SALES_SQL)
    streamed = VersionedTable(spark, dim, "x INT").read().select(*DIM_COLUMNS)
    batch = catch_up_load(spark, src).dimension()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_new_orders_leave_older_ranges_alone(spark):
    base = tempfile.mkdtemp(prefix="stream-ranges-")
    landing, orders = os.path.join(base, "landing"), os.path.join(base, "orders")
    day = dt.date(2024, 1, 1)

    def load():
        upsert_orders(order_feed_stream(spark, landing + "/*"), orders, os.path.join(base, "q"),
                      os.path.join(base, "ck"), ids_per_range=10).awaitTermination()
        return {(r, v): set(os.listdir(os.path.join(orders, r, v)))
                for r in os.listdir(orders) if r.startswith("range=")
                for v in os.listdir(os.path.join(orders, r))}

    _landing_file(spark, landing, "f1", [(i, day, 1, 1.0) for i in range(1, 26)], "2024-01-02 01:00:00")
    first = load()
    _landing_file(spark, landing, "f2", [(i, day, 2, 1.0) for i in range(25, 35)], "2024-01-03 01:00:00")
    second = load()
    assert {r for r, _ in first} == {"range=0", "range=1", "range=2"}
    assert {key: second[key] for key in first} == first
    assert {r for r, _ in set(second) - set(first)} == {"range=2", "range=3"}
    rows = {r["OrderId"]: r["Quantity"] for r in orders_table(spark, orders, 10).read().collect()}
    assert rows == {i: 1 if i < 25 else 2 for i in range(1, 35)}


def test_running_stream_removes_replaced_versions(spark):
    base = tempfile.mkdtemp(prefix="stream-versions-")
    landing, orders = os.path.join(base, "landing"), os.path.join(base, "orders")
    for k in range(6):
        _landing_file(spark, landing, f"f{k}", [(1, dt.date(2024, 1, 1), k, 1.0)],
                      f"2024-01-0{k + 2} 01:00:00")
    upsert_orders(order_feed_stream(spark, landing + "/*", 1), orders, os.path.join(base, "q"),
                  os.path.join(base, "ck")).awaitTermination()
    assert len(os.listdir(os.path.join(orders, "range=0"))) == KEPT_VERSIONS
    assert [r["Quantity"] for r in orders_table(spark, orders).read().collect()] == [5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_history_does_not_depend_on_the_files(spark, folder):
    from starforge.plans.orders.catchup import catch_up_load
    from starforge.plans.orders.load import DIM_COLUMNS
    from starforge.streaming.jobs import run_streaming_scd2_product
    from tests.conftest import data_dir

    streamed = run_streaming_scd2_product(spark, data_dir(folder)).select(*DIM_COLUMNS)
    batch = catch_up_load(spark, data_dir(folder)).dimension()
    assert streamed.where("is_current = 'N'").count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_csv_landing_files_take_name_and_time_from_the_file(spark):
    base = tempfile.mkdtemp(prefix="stream-csv-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    header = ",".join(ORDER_COLUMNS)
    # Made-up order lines for the test.
    for name, order_id, qty in (("orders_20240101_000.csv", 1, 2), ("orders_20240102_000.csv", 1, 5)):
        with open(os.path.join(landing, name), "w") as f:
            f.write(header + "\n")
            f.write(f"{order_id},2024-01-01,Std,C,US,X,S,10001,R,c,s,P1,1.5,2.5,{qty},10\n")
        stamp = 1_704_100_000 + (0 if "0101" in name else 86_400)
        os.utime(os.path.join(landing, name), (stamp, stamp))
    orders = os.path.join(base, "orders")
    upsert_orders(order_feed_stream(spark, landing, 1, fmt="csv"), orders, os.path.join(base, "q"),
                  os.path.join(base, "ck")).awaitTermination()
    rows = orders_table(spark, orders).read().collect()
    assert len(rows) == 1
    assert rows[0]["Quantity"] == 5 and rows[0]["source_file"].endswith("orders_20240102_000.csv")
    assert rows[0]["landed_at"] is not None and rows[0]["PostalCode"] == 10001
