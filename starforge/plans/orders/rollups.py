"""A small roll-up of the sales per load, from which yearly reports are put together.

A load's roll-up holds counts and sums, and theta sketches of the orders and product versions
it saw.  Sketches merge without counting an order twice, so a report over years of sales
reads a few rows per load and never the fact.  With 2^14 entries a sketch is exact up to some
16,000 distinct values and lies within 5 % (six standard errors) of any larger number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.orders.load import OrderWarehouse
from starforge.plans.orders.reports import loaded_orders

SKETCH_LOG_ENTRIES = 14


def roll_up_sales(fact: DataFrame) -> DataFrame:
    """Rows, quantity, net sales and sketches of the distinct keys per region and order year."""
    return fact.groupBy("Region", F.year("OrderDate").alias("order_year")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("Quantity").alias("total_quantity"),
        F.sum("Final_Price").alias("net_sales"),
        F.theta_sketch_agg("OrderId", SKETCH_LOG_ENTRIES).alias("orders"),
        F.theta_sketch_agg("Product_SK", SKETCH_LOG_ENTRIES).alias("versions"))


def combine_rollups(rollups: DataFrame) -> DataFrame:
    """Totals and estimated distinct orders and product versions over any set of roll-ups."""
    def distinct(sketches: str) -> F.Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketches, SKETCH_LOG_ENTRIES))

    return rollups.groupBy("Region", "order_year").agg(
        F.sum("fact_rows").alias("fact_rows"), F.sum("total_quantity").alias("total_quantity"),
        F.sum("net_sales").alias("net_sales"), distinct("orders").alias("approx_orders"),
        distinct("versions").alias("approx_versions"))


def yearly_sales(wh: OrderWarehouse) -> DataFrame:
    """Sales per region and year from the stored roll-ups, after adding those of new loads."""
    wh.load_rollups(roll_up_sales)
    return combine_rollups(wh.rollups())


def run_sales_rollup_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per region and year, put together from one stored roll-up per load."""
    return yearly_sales(loaded_orders(spark, source_dir))
