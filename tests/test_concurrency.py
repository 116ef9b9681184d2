"""Loads started from several threads of one session do not disturb each other."""

from concurrent.futures import ThreadPoolExecutor

from starforge.plans.warehouse.build import run_warehouse_refresh
from tests.conftest import data_dir


def test_parallel_refreshes_agree(spark):
    folders = [data_dir("sf0.001"), data_dir("odd"), data_dir("sf0.001")]
    with ThreadPoolExecutor(len(folders)) as pool:
        outs = list(pool.map(lambda d: sorted(tuple(r) for r in run_warehouse_refresh(spark, d).collect()),
                             folders))
    assert outs[0] == outs[2]
    assert len(outs[1]) == 15 and outs[1] != outs[0]
