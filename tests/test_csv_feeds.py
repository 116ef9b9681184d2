"""Bronze loads from header CSV files equal loads from Parquet (an exact round trip)."""

import datetime as dt
import os
import tempfile

from starforge.plans.warehouse.build import load_bronze
from starforge.session import new_run_folder
from starforge.sources import (WAREHOUSE_FEEDS, TableStore, read_csv_inferred, read_feed,
                               sanitize_column_names)
from starforge.sources.feeds import found_types
from tests.conftest import data_dir


def test_csv_round_trip(spark):
    src = data_dir("odd")
    csv_dir = tempfile.mkdtemp(prefix="csv-feeds-")
    for feed in WAREHOUSE_FEEDS:
        (read_feed(spark, src, feed).coalesce(1).write.mode("overwrite")
         .option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("nullValue", "\\N")
         .csv(os.path.join(csv_dir, f"{feed}.csv")))
    from_parquet = TableStore(spark, new_run_folder(spark, "bronze-pq"), register=False)
    from_csv = TableStore(spark, new_run_folder(spark, "bronze-csv"), register=False)
    counts_pq = load_bronze(spark, src, from_parquet)
    counts_csv = load_bronze(spark, csv_dir, from_csv, fmt="csv", csv_null_value="\\N")
    assert [(r.table_name, r.row_count) for r in counts_pq] == \
        [(r.table_name, r.row_count) for r in counts_csv]
    for feed in WAREHOUSE_FEEDS:
        a, b = from_parquet.read("bronze", feed), from_csv.read("bronze", feed)
        assert a.schema == b.schema, feed
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, feed


def test_unreadable_csv_values_become_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    # Made-up rows for the test: a text id and an impossible date.
    with open(os.path.join(folder, "crm_cust_info.csv"), "w") as f:
        f.write("id,key,first,last,marital,gender,created\n")
        f.write("abc,CU1,A,B,S,F,2024-02-30\n")
        f.write("7,CU7, Ann ,Lee,m,f,2024-01-05\n")
    rows = sorted(read_feed(spark, folder, "crm_cust_info", fmt="csv").collect(),
                  key=lambda r: r["cst_key"])
    assert rows[0]["cst_id"] is None and rows[0]["cst_create_date"] is None
    assert rows[1]["cst_id"] == 7 and rows[1]["cst_firstname"] == " Ann "


def test_csv_landing_files_load_by_arrival_month(spark):
    from starforge.plans.orders.catchup import catch_up_load
    from starforge.plans.orders.load import run_incremental_load
    from starforge.sources import ORDER_COLUMNS

    src = tempfile.mkdtemp(prefix="csv-landing-")
    landing = os.path.join(src, "order_feed.csv")
    os.makedirs(landing)
    header = ",".join(ORDER_COLUMNS)
    # Made-up order lines: two files landing in January, one in February with a late row.
    files = [("orders_20240110_000.csv", "2024-01-09", 1, "2024-01-10"),
             ("orders_20240120_000.csv", "2024-01-19", 2, "2024-01-20"),
             ("orders_20240205_000.csv", "2024-01-15", 3, "2024-02-05")]
    for name, order_date, order_id, landed in files:
        path = os.path.join(landing, name)
        with open(path, "w") as f:
            f.write(header + "\n")
            f.write(f"{order_id},{order_date},Std,C,US,X,S,10001,R,c,s,P1,1.5,2.5,1,10\n")
        stamp = dt.datetime.fromisoformat(landed).replace(tzinfo=dt.timezone.utc).timestamp() + 3600
        os.utime(path, (stamp, stamp))
    wh, reports = run_incremental_load(spark, src, fmt="csv")
    assert [(r.batch_month, r.bronze_rows) for r in reports] == \
        [(dt.date(2024, 1, 1), 2), (dt.date(2024, 2, 1), 0)]
    bronze = wh.bronze().collect()
    assert sorted(r["OrderId"] for r in bronze) == [1, 2]
    assert all(r["loaded_at"] is not None for r in bronze)
    caught_up = catch_up_load(spark, src, fmt="csv")
    assert caught_up.fact().count() == wh.fact().count() == 2


def test_types_are_found_from_all_values(spark, tmp_path):
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "a.csv").write_text('Order Id,Price,Day,Zip,City,None\n1,2,2024-01-31,01234," Aix, ""sud""\nFR ",\n')
    (tmp_path / "b.csv").write_text("Order Id,Price,Day,Zip,City,None\n-2,2.5,2024-02-29,5,Köln,\n,,,,,\n")
    df = sanitize_column_names(read_csv_inferred(spark, str(tmp_path)))
    assert df.dtypes == [("Order_Id", "bigint"), ("Price", "double"), ("Day", "date"), ("Zip", "string"),
                         ("City", "string"), ("None", "string")]
    rows = {r[0]: tuple(r)[1:] for r in df.collect()}
    assert rows[1] == (2.0, dt.date(2024, 1, 31), "01234", ' Aix, "sud"\nFR ', None)
    assert rows[None] == (None,) * 5
    texts = spark.createDataFrame([("99999999999999999999", "2024-02-30")], "big string, day string")
    assert found_types(texts) == {"big": "double", "day": "string"}
