"""Structured Streaming jobs over the order feed's landing files.

Landing files are read as a file stream with the feed's declared schema;
the checkpoint records which files were processed, so each file is read
once and a restarted stream resumes without loss or double counting.

Sinks are Parquet tables kept as numbered versions (``version=<epoch id>``).
``foreachBatch`` computes the next version from the latest version written
by an *earlier* epoch and the micro-batch, and overwrites its own version
folder; a micro-batch replayed after a failure therefore produces exactly
the same version.  Readers take the newest committed version.  The orders
table is split into ranges of order ids, which grow with time, so new orders
leave the files of older ones alone; the day totals and the product dimension,
sized like an aggregate and a dimension, are rewritten whole.

A running stream removes the versions that it wrote and replaced, except the
newest ``KEPT_VERSIONS``: a replay needs the one before its own, and readers
get time to finish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import gross_amount, net_amount
from starforge.operators.dedup import latest_per_key
from starforge.plans.orders.catchup import advance_dimension
from starforge.plans.orders.load import DIM_COLUMNS, DIM_SCHEMA, TRACKED
from starforge.sources import FEED_SCHEMAS, ORDER_COLUMNS, feed_schema
from starforge.sources.tables import (committed_partitions, create_marker, is_file, plain_partitions,
                                      remove_folder)


def order_feed_stream(spark: SparkSession, landing_path: str,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The order feed's landing files as a stream, oldest files first.

    ``landing_path`` is the landing folder, a glob, or a single landed file.
    Parquet landings carry ``source_file`` and ``landed_at``; header CSV
    landings hold only the order columns, so those two come from the file's
    path and modification time.
    """
    if fmt == "csv":
        business = FEED_SCHEMAS["order_feed"].rsplit(", source_file", 1)[0]
        reader = spark.readStream.schema(business).option("header", True)
    elif fmt == "parquet":
        reader = spark.readStream.schema(feed_schema("order_feed"))
    else:
        raise ValueError(f"unsupported landing format {fmt!r}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, landing_path):
        # A file stream lists a folder or a glob; a one-file glob reads just that file.
        parent, name = landing_path.rstrip("/").rsplit("/", 1)
        landing_path = f"{parent}/{{{name}}}"
    if fmt == "parquet":
        return reader.parquet(landing_path)
    rows = reader.csv(landing_path)
    return rows.select(*[F.col(c) for c in ORDER_COLUMNS],
                       F.col("_metadata.file_path").alias("source_file"),
                       F.col("_metadata.file_modification_time").alias("landed_at"))


KEPT_VERSIONS = 3


class VersionedTable:
    """A sink table stored as one complete version per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._versions: set[int] | None = None
        self._own: set[int] = set()  # written through this object

    def versions(self) -> list[int]:
        """Committed versions: listed once, then kept up to date by ``write``."""
        if self._versions is None:
            self._versions = {int(v) for v in committed_partitions(self.spark, self.path, "version")}
        return sorted(self._versions)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before`` when given)."""
        ids = [v for v in self.versions() if before is None or v < before]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(f"{self.path}/version={ids[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        self.versions()
        self._versions.add(version)
        self._own.add(version)
        for old in self.versions()[:-KEPT_VERSIONS]:
            if old in self._own:
                remove_folder(self.spark, f"{self.path}/version={old}")
                self._own.remove(old)
                self._versions.remove(old)


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch that is computed once, however many steps read it."""
    batch = batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- orders upsert

ORDER_TABLE_COLUMNS = (*ORDER_COLUMNS, "source_file", "landed_at")
ORDER_TABLE_SCHEMA = FEED_SCHEMAS["order_feed"]


def latest_order_versions(rows: DataFrame) -> DataFrame:
    """One row per order id: the latest landing, then the greatest file, then the smallest row."""
    order = ([F.col("landed_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
             + [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS if c != "OrderId"])
    return latest_per_key(rows, ["OrderId"], order)


# Order ids in one range.  A range holds at most one row per id, so this bounds its file.
IDS_PER_RANGE = 1_000_000


class RangedVersions:
    """A table keyed by an integer column, cut into ranges of keys, each kept as numbered versions.

    A write replaces only the ranges its rows fall into (as version ``version``
    of each), so the cost of a micro-batch follows the keys it carries rather
    than the size of the table.  Readers take, per range, the newest committed
    version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, width: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.width = width
        self._committed: dict[int, set[int]] | None = None
        self._own: set[tuple[int, int]] = set()  # (range, version) written through this object

    def _range_versions(self) -> dict[int, set[int]]:
        """Committed versions per range: listed once, then kept up to date by ``write``."""
        if self._committed is None:
            self._committed = {
                int(r): {int(v) for v in committed_partitions(self.spark, self._folder(r), "version")}
                for r in plain_partitions(self.spark, self.path, "range")}
        return self._committed

    def _folder(self, of_range: int | str, version: int | None = None) -> str:
        folder = f"{self.path}/range={of_range}"
        return folder if version is None else f"{folder}/version={version}"

    def range_of(self) -> F.Column:
        return F.expr(f"`{self.key}` div {self.width}")

    def read(self, before: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The newest versions (older than ``before`` when given) of all ranges or of ``only`` some."""
        paths = []
        for r, committed in sorted(self._range_versions().items()):
            versions = [v for v in committed if before is None or v < before]
            if versions and (only is None or r in only):
                paths.append(self._folder(r, max(versions)))
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, version: int, touched: list[int]) -> None:
        """Replace the ``touched`` ranges by ``df``, one file each."""
        (df.withColumn("range", self.range_of()).withColumn("version", F.lit(version))
         .repartition("range").write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("range", "version").parquet(self.path))
        committed = self._range_versions()
        for r in touched:
            create_marker(self.spark, self._folder(r, version))
            committed.setdefault(r, set()).add(version)
            self._own.add((r, version))
            for old in sorted(committed[r])[:-KEPT_VERSIONS]:
                if (r, old) in self._own:
                    remove_folder(self.spark, self._folder(r, old))
                    self._own.remove((r, old))
                    committed[r].remove(old)


def orders_table(spark: SparkSession, path: str, ids_per_range: int = IDS_PER_RANGE) -> RangedVersions:
    return RangedVersions(spark, path, ORDER_TABLE_SCHEMA, "OrderId", ids_per_range)


def upsert_orders(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                  available_now: bool = True, ids_per_range: int = IDS_PER_RANGE) -> StreamingQuery:
    """Merge each micro-batch into an orders table keyed by order id; quarantine NULL ids.

    Only the id ranges that the micro-batch's orders fall into are rewritten.  A table keeps
    the ``ids_per_range`` it was first written with.
    """
    spark = stream.sparkSession
    table = orders_table(spark, table_path, ids_per_range)

    def merge(batch: DataFrame, epoch: int) -> None:
        with held(batch.select(*ORDER_TABLE_COLUMNS)) as rows:
            (rows.where(F.col("OrderId").isNull()).write.mode("overwrite")
             .parquet(f"{quarantine_path.rstrip('/')}/version={epoch}"))
            incoming = rows.where(F.col("OrderId").isNotNull())
            touched = sorted(r[0] for r in incoming.select(table.range_of()).distinct().collect())
            if touched:
                base = table.read(before=epoch, only=set(touched))
                table.write(latest_order_versions(base.unionByName(incoming)), epoch, touched)

    return _run(stream, merge, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- daily net sales

DAILY_SCHEMA = ("OrderDate DATE, Region STRING, row_count BIGINT, gross_sales DOUBLE, "
                "net_sales DOUBLE")


def daily_net_sales_stream(stream: DataFrame, lateness: str = "90 days") -> DataFrame:
    """Running totals per (order day, region); state older than ``lateness`` is dropped."""
    dated = (stream.where(F.col("OrderDate").isNotNull())
             .withColumn("event_time", F.col("OrderDate").cast("timestamp"))
             .withWatermark("event_time", lateness))
    return dated.groupBy("event_time", "OrderDate", "Region").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(gross_amount("ListPrice", "Quantity")).alias("gross_sales"),
        F.sum(net_amount("ListPrice", "Quantity", "DiscountPercent")).alias("net_sales"))


def write_daily_net_sales(stream: DataFrame, table_path: str, checkpoint: str,
                          lateness: str = "90 days", available_now: bool = True) -> StreamingQuery:
    """Keep a table of day totals: each micro-batch replaces the totals it updated."""
    spark = stream.sparkSession
    table = VersionedTable(spark, table_path, DAILY_SCHEMA)

    def merge(updates: DataFrame, epoch: int) -> None:
        with held(updates.select("OrderDate", "Region", "row_count", "gross_sales", "net_sales")) as new:
            old = table.read(before=epoch)
            keep = old.join(new, old["OrderDate"].eqNullSafe(new["OrderDate"])
                            & old["Region"].eqNullSafe(new["Region"]), "left_anti")
            table.write(keep.unionByName(new), epoch)

    return _run(daily_net_sales_stream(stream, lateness), merge, checkpoint, "update", available_now)


# ---------------------------------------------------------------- type-2 product dimension

MARK_SCHEMA = "mark DATE"


def maintain_product_dimension(stream: DataFrame, table_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch to the type-2 product dimension as one new version.

    Inside a micro-batch the landing months are applied in order, each with its latest
    landing time as clock, so the history does not depend on how many files a micro-batch
    takes.  As in the batch load, only orders dated after every order that landed earlier
    are staged, so late rows cannot roll attributes back.
    """
    spark = stream.sparkSession
    dim = VersionedTable(spark, table_path, DIM_SCHEMA)
    marks = VersionedTable(spark, f"{table_path.rstrip('/')}_marks", MARK_SCHEMA)

    def merge(batch: DataFrame, epoch: int) -> None:
        with held(batch.select("OrderId", "OrderDate", "ProductId", *TRACKED, "landed_at")) as rows:
            if rows.isEmpty():
                return
            mark_rows = marks.read(before=epoch).collect()
            mark = mark_rows[0]["mark"] if mark_rows else None
            dim.write(advance_dimension(dim.read(before=epoch), rows, mark).select(*DIM_COLUMNS), epoch)
            latest = rows.agg(F.greatest(F.max("OrderDate"), F.lit(mark).cast("date")).alias("mark"))
            marks.write(latest, epoch)

    return _run(stream, merge, checkpoint, available_now=available_now)


__all__ = ["RangedVersions", "VersionedTable", "daily_net_sales_stream", "latest_order_versions",
           "maintain_product_dimension", "order_feed_stream", "orders_table", "upsert_orders",
           "write_daily_net_sales"]
