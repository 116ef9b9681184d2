"""Customer versions from dated rows, by hand and against the customer table."""

from datetime import date

import pytest

from starforge.plans.warehouse.build import cleanse_customers
from starforge.plans.warehouse.history import HISTORY_COLUMNS, customer_history
from starforge.sources import FEED_SCHEMAS, read_feed
from tests.conftest import data_dir


def test_versions_of_made_up_customers(spark):
    def day(n):
        return date(2024, 1, n)

    rows = [(1, "K1", " Ann", "Lee", "S", "F", day(3)), (1, "K1", "Ann ", "Lee", "s", "f", day(5)),
            (1, "K1", "Ann", "Ray", "M", "F", day(9)), (1, "K1", "Ann", "Ray", "M", "F", day(9)),
            (1, "K1", "Ann", "Lee", "S", "F", day(20)), (2, "K2", None, "Oz", None, None, None),
            (2, "K2", "Bo", "Oz", None, None, day(2)), (2, "K2", "bo", "Oz", None, None, day(3)),
            (3, None, None, None, None, None, None), (None, "K4", "x", "y", "S", "M", day(1))]
    df = spark.createDataFrame(rows, FEED_SCHEMAS["crm_cust_info"])
    found = sorted((r.cst_id, r.version_no, r.cst_firstname, r.cst_lastname, r.start_date, r.end_date)
                   for r in customer_history(df).collect())
    assert found == [(1, 1, "Ann", "Lee", day(3), day(8)), (1, 2, "Ann", "Ray", day(9), day(19)),
                     (1, 3, "Ann", "Lee", day(20), None), (2, 1, None, "Oz", None, day(1)),
                     (2, 2, "Bo", "Oz", day(2), day(2)), (2, 3, "bo", "Oz", day(3), None),
                     (3, 1, None, None, None, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_version_is_the_customer_table(spark, folder):
    raw = read_feed(spark, data_dir(folder), "crm_cust_info")
    history = customer_history(raw)
    last = history.where("end_date IS NULL").select("cst_id", *HISTORY_COLUMNS)
    customers = cleanse_customers(raw).select("cst_id", *HISTORY_COLUMNS)
    assert last.exceptAll(customers).isEmpty() and customers.exceptAll(last).isEmpty()
    assert history.exceptAll(customer_history(raw.unionByName(raw))).isEmpty()
