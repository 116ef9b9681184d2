"""Late orders are loaded once, below the marks, without touching what is there."""

import pytest
from pyspark.sql import functions as F

from starforge.plans.orders.catchup import catch_up_load
from starforge.plans.orders.load import OrderWarehouse
from starforge.plans.orders.reports import recover_late_orders
from starforge.sources import read_feed
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_orders_are_recovered_once(spark, folder):
    feed = read_feed(spark, data_dir(folder), "order_feed")
    wh = catch_up_load(spark, data_dir(folder))
    before = {tuple(r) for r in wh.fact().collect()}
    dimension = {tuple(r) for r in wh.dimension().collect()}
    added = [tuple(r) for r in recover_late_orders(wh, feed).collect()]
    after = [tuple(r) for r in wh.fact().collect()]

    # By hand: the last landed row of every dated order that the fact lacks.
    known, wanted = {r[0] for r in before}, {}
    for r in sorted(feed.collect(), key=lambda r: (r.landed_at, r.source_file)):
        if r.OrderId is not None and r.OrderDate is not None and str(r.OrderId) not in known:
            wanted[str(r.OrderId)] = r
    assert added and sorted(r[0] for r in added) == sorted(wanted)
    current = {r[1]: r[0] for r in dimension if r[4] == "Y" and r[1] is not None}
    for row in added:
        source = wanted[row[0]]
        assert row[1] == source.OrderDate and row[15] == current.get(source.ProductId)
    assert len(after) == len(set(added)) + wh.fact().count() - len(added) and before <= set(after)
    assert max(r[1] for r in after) == max(r[1] for r in before)
    assert {tuple(r) for r in wh.dimension().collect()} == dimension
    assert wh.bronze().where(F.col("OrderId").isin(*[int(k) for k in list(wanted)[:5]])).count() == min(5, len(wanted))

    assert recover_late_orders(wh, feed).count() == 0
    reopened = OrderWarehouse(spark, wh.root)
    assert reopened.mark("fact") == max(r[1] for r in before)
    assert reopened.pending(feed) == [] and reopened.fact().count() == len(after)
