"""Rollback of landed batches, roll-ups per load, and the fact compared with its source."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from starforge.plans.orders.catchup import catch_up_load
from starforge.plans.orders.load import DIM_SCHEMA, TABLE_SCHEMAS, OrderWarehouse, feed_batches
from starforge.plans.orders.reconcile import COMPARED, layer_row_differences
from starforge.plans.orders.reports import recover_late_orders
from starforge.plans.orders.rollups import combine_rollups, yearly_sales
from starforge.session import new_run_folder
from starforge.sources import FEED_SCHEMAS, read_feed
from tests.conftest import data_dir


def contents(wh):
    tables = {"bronze": wh.bronze(), "silver": wh.silver(), "dimension": wh.dimension(), "fact": wh.fact()}
    return {name: sorted(map(repr, table.collect())) for name, table in tables.items()}


def test_rollback_restores_the_tables_and_lets_the_batches_land_again(spark):
    feed = read_feed(spark, data_dir("sf0.001"), "order_feed")
    batches = feed_batches(feed)[:6]
    landed = feed.where(F.col("landed_at") <= F.lit(batches[-1].now)).cache()
    wh = OrderWarehouse(spark, new_run_folder(spark, "rollback"))
    wh.run(landed, batches[:3])
    early = contents(wh)
    wh.run(landed, batches[3:])
    yearly_sales(wh).collect()
    recover_late_orders(wh, landed).count()
    wh.roll_back(batches[5].month)       # the recovery and the last batch
    wh.run(landed)
    late = contents(wh)

    current = {name: {row for row in rows if "is_current='Y'" in row}
               for name, rows in (("early", early["dimension"]), ("late", late["dimension"]))}
    reports = {r.table_name: (r.rows_removed, r.rows_reopened, r.rows_left)
               for r in wh.roll_back(batches[3].month)}
    assert contents(wh) == early
    for name, rows in early.items():
        reopened = len(current["early"] - current["late"]) if name == "dimension" else 0
        assert reports[name] == (len(late[name]) - len(rows), reopened, len(rows))
    again = wh.roll_back(batches[3].month)
    assert all(r.rows_removed == r.rows_reopened == 0 for r in again)

    wh = OrderWarehouse(spark, wh.root)   # a new run finds the same state
    assert contents(wh) == early and not [u for u in wh.done_loads("rollup") if u > batches[2].landed_until]
    wh.run(landed)
    assert contents(wh) == late
    assert {r.rows_removed for r in wh.roll_back(date(2100, 1, 1))} == {0} and contents(wh) == late
    assert [r.rows_left for r in wh.roll_back(date(1990, 1, 1))] == [0, 0, 0, 0]


def test_rollback_refuses_when_the_earlier_dimension_is_not_stored(spark):
    wh = catch_up_load(spark, data_dir("sf0.001"))
    before = wh.fact().count()
    with pytest.raises(ValueError):
        wh.roll_back(date(2023, 7, 1))
    assert wh.fact().count() == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rollups_add_up_to_the_fact(spark, folder):
    wh = catch_up_load(spark, data_dir(folder))
    found = {(r.Region, r.order_year): r for r in yearly_sales(wh).collect()}
    groups = defaultdict(list)
    for r in wh.fact().collect():
        groups[r.Region, r.OrderDate.year].append(r)
    assert set(found) == set(groups)
    for key, rows in groups.items():
        r = found[key]
        assert r.fact_rows == len(rows)
        amounts = [x.Final_Price for x in rows if x.Final_Price is not None]
        assert r.net_sales == (pytest.approx(sum(amounts)) if amounts else None)
        quantities = [x.Quantity for x in rows if x.Quantity is not None]
        assert r.total_quantity == (sum(quantities) if quantities else None)
        assert r.approx_orders == len({x.OrderId for x in rows} - {None})
        assert r.approx_versions == len({x.Product_SK for x in rows} - {None})
    assert wh.load_rollups(lambda fact: fact) == 0      # every load has its roll-up


def test_sketches_stay_within_five_percent(spark):
    from starforge.plans.orders.rollups import roll_up_sales
    fact = spark.range(200_000).select(F.lit("West").alias("Region"), F.lit(date(2024, 1, 1)).alias("OrderDate"),
                                       F.lit(1).alias("Quantity"), F.lit(1.0).alias("Final_Price"),
                                       F.col("id").cast("string").alias("OrderId"), (F.col("id") % 30).alias("Product_SK"))
    halves = roll_up_sales(fact.where("id < 120000")).unionByName(roll_up_sales(fact.where("id >= 80000")))
    row = combine_rollups(halves).first()
    assert abs(row.approx_orders - 200_000) < 10_000 and row.approx_versions == 30


def test_differences_between_source_and_fact(spark):
    # Made-up orders: 1 equal, 2 lost, 3 changed, 4 repeated, 5 changed and repeated, 9 and NULL added.
    def source(order, city="Bonn", postal=53111):
        return (order, date(2024, 1, 1), "Air", "Home", "DE", city, None, postal, "West", "x", "y", "P1", 1.0, 2.0,
                3, 0.0, "f", None)

    def fact(order, city="Bonn", postal="53111", version=1):
        return (order, date(2024, 1, 1), postal, "Air", "Home", "DE", city, None, "West", 1.0, 2.0, 3, 0.0, 6.0, 6.0,
                version)

    orders = spark.createDataFrame([source(k) for k in (1, 2, 3, 4, 5)] + [source(6, None, None)],
                                   FEED_SCHEMAS["order_feed"])
    facts = spark.createDataFrame(
        [fact("1"), fact("3", "bonn", None, 2), fact("4"), fact("4"), fact("5"), fact("5", version=None),
         fact("6", None, None), fact("9"), fact(None), fact(None)], TABLE_SCHEMAS["fact"])
    dim = spark.createDataFrame([(1, "P1", "x", "y", "Y", None, None, None), (2, "P2", "x", "y", "Y", None, None, None)],
                                DIM_SCHEMA)
    found = {r.OrderId: tuple(r)[1:] for r in layer_row_differences(orders, facts, dim).collect()}
    assert found == {2: ("lost", 0, []), 3: ("changed", 1, ["City", "PostalCode", "ProductId"]),
                     4: ("repeated", 2, []), 5: ("changed", 2, ["ProductId"]), 9: ("added", 1, []),
                     None: ("added", 2, [])}
    assert set(COMPARED) - {"ProductId"} <= set(facts.columns)
