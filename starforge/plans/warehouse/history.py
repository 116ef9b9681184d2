"""Customer history: what the CRM rows of each day changed about a customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import GENDER_CODES, MARITAL_STATUS_CODES, decode_codes, trim_spaces
from starforge.operators.dedup import latest_per_key
from starforge.operators.ordering import total_order
from starforge.sources import read_feed

HISTORY_COLUMNS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_history(raw: DataFrame) -> DataFrame:
    """Versions of every customer, each valid from its first CRM row to the day before the next.

    One row per customer and day counts, chosen as for the customer table, so repeated rows
    add nothing and the last version is the customer as that table has it.  A customer has at most one
    row a day when versions are formed, however many rows were delivered.
    """
    with_id = raw.where(F.col("cst_id").isNotNull())
    order = total_order(with_id, [], exclude=("cst_id", "cst_create_date"))
    daily = latest_per_key(with_id, ["cst_id", "cst_create_date"], order).select(
        "cst_id", "cst_create_date", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"))
    by_date = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(by_date)) for c in HISTORY_COLUMNS])
    opened = daily.withColumn("__opens", (F.row_number().over(by_date) == 1) | ~same).where("__opens")
    return opened.select("cst_id", F.row_number().over(by_date).alias("version_no"), *HISTORY_COLUMNS,
                         F.col("cst_create_date").alias("start_date"),
                         F.date_sub(F.lead("cst_create_date").over(by_date), 1).alias("end_date"))


def run_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every customer in the dated CRM rows."""
    return customer_history(read_feed(spark, source_dir, "crm_cust_info"))
