"""Runnable streaming jobs: drain the landed files of a source folder and return the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import new_run_folder
from starforge.sources.feeds import feed_path
from starforge.streaming.orders import (DAILY_SCHEMA, VersionedTable, maintain_product_dimension,
                                        order_feed_stream, orders_table, upsert_orders,
                                        write_daily_net_sales)
from starforge.plans.orders.load import DIM_SCHEMA


def _landing(source_dir: str) -> str:
    return feed_path(source_dir, "order_feed")


def run_order_feed_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed order files into the orders table keyed by order id."""
    root = new_run_folder(spark, "orders-stream")
    q = upsert_orders(order_feed_stream(spark, _landing(source_dir)), f"{root}/orders",
                      f"{root}/orders_quarantine", f"{root}/_checkpoint")
    q.awaitTermination()
    return orders_table(spark, f"{root}/orders").read()


def run_streaming_daily_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed order files into per-day, per-region gross and net totals."""
    root = new_run_folder(spark, "daily-stream")
    q = write_daily_net_sales(order_feed_stream(spark, _landing(source_dir)), f"{root}/daily",
                              f"{root}/_checkpoint")
    q.awaitTermination()
    return VersionedTable(spark, f"{root}/daily", DAILY_SCHEMA).read()


def run_streaming_scd2_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed order files into the type-2 product dimension."""
    root = new_run_folder(spark, "dim-stream")
    q = maintain_product_dimension(order_feed_stream(spark, _landing(source_dir)),
                                   f"{root}/dim_product", f"{root}/_checkpoint")
    q.awaitTermination()
    return VersionedTable(spark, f"{root}/dim_product", DIM_SCHEMA).read()
