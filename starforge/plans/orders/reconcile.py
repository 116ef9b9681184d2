"""Undo wrongly landed batches, and compare the order fact with its source order by order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import left_join_dimension
from starforge.plans.orders.load import RollbackReport, run_incremental_load
from starforge.plans.orders.reports import loaded_orders
from starforge.streaming.jobs import run_order_feed_upsert_stream

COMPARED = ("OrderDate", "ShipMode", "Segment", "Country", "City", "State", "PostalCode", "Region",
            "CostPrice", "ListPrice", "Quantity", "DiscountPercent", "ProductId")
# First month that the rollback job undoes by default.
FIRST_WRONG_MONTH = date(2023, 7, 1)


def layer_row_differences(source: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders that the fact lost, added, changed or repeats, compared with one source row each.

    Every fact row is compared where it meets its source row and leaves one bit per differing
    column, so an order's many rows are merged before they move.  Fact rows without an order id count as one
    order that the source lacks; they take no part in the join.
    """
    facts = left_join_dimension(fact, dim.select("Product_SK", "ProductId"), "Product_SK", "Product_SK",
                                ["ProductId"]).select(F.col("OrderId").cast("bigint").alias("OrderId"), *COMPARED)
    kinds = facts.schema
    expected = source.where(F.col("OrderId").isNotNull()).select(F.col("OrderId").alias("__id"), F.struct(
        *[F.col(c).cast(kinds[c].dataType).alias(c) for c in COMPARED]).alias("__source"))
    with_id = facts.where(F.col("OrderId").isNotNull())
    joined = with_id.join(expected, F.col("OrderId") == F.col("__id"), "left")
    bits = sum((F.when(F.col(c).eqNullSafe(F.col(f"__source.{c}")), 0).otherwise(1 << i)
                for i, c in enumerate(COMPARED)), F.lit(0))
    known = F.col("__id").isNotNull()
    compared = joined.select("OrderId", known.alias("known"), F.when(known, bits).otherwise(0).alias("bits"))
    strangers = facts.where(F.col("OrderId").isNull()).select("OrderId", F.lit(False).alias("known"),
                                                             F.lit(0).alias("bits"))
    orders = compared.unionByName(strangers).groupBy("OrderId").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.bool_or("known").alias("known"), F.bit_or("bits").alias("bits"))
    changed = F.array_compact(F.array(*[F.when(F.col("bits").bitwiseAND(1 << i) != 0, c)
                                        for i, c in enumerate(COMPARED)]))
    differing = orders.where(~F.col("known") | (F.col("bits") != 0) | (F.col("fact_rows") > 1)).select(
        "OrderId", F.when(~F.col("known"), "added").when(F.col("bits") != 0, "changed")
        .otherwise("repeated").alias("difference"), "fact_rows", changed.alias("changed_columns"))
    lost = (expected.select(F.col("__id").alias("OrderId")).join(with_id.select("OrderId"), "OrderId", "left_anti")
            .select("OrderId", F.lit("lost").alias("difference"), F.lit(0).cast("long").alias("fact_rows"),
                    F.array().cast("array<string>").alias("changed_columns")))
    return differing.unionByName(lost)


def rollback_frame(spark: SparkSession, reports: list[RollbackReport]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.rows_removed, r.rows_reopened, r.rows_left) for r in reports],
                                 "table_name STRING, rows_removed BIGINT, rows_reopened BIGINT, rows_left BIGINT")


def run_layer_row_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders on which the fact and the upserted order table disagree."""
    wh = loaded_orders(spark, source_dir)
    return layer_row_differences(run_order_feed_upsert_stream(spark, source_dir), wh.fact(), wh.dimension())


def run_order_batch_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed batch into new tables, then undo those since ``FIRST_WRONG_MONTH``."""
    wh, _ = run_incremental_load(spark, source_dir)
    return rollback_frame(spark, wh.roll_back(FIRST_WRONG_MONTH))
