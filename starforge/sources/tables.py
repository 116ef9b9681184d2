"""Table stores: where each layer's tables live and how they are replaced.

A ``TableStore`` keeps every table as a Parquet folder under one root (a
shared folder on a cluster) and registers it as an external table in a
per-layer database, ``<prefix>_<layer>``.  ``replace`` overwrites a table in
one write and counts the rows during that write with an ``Observation``, so
no second scan is needed for the load log.
"""

from __future__ import annotations

import logging
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("starforge")

_CATALOG_LOCK = threading.Lock()


class TableStore:
    def __init__(self, spark: SparkSession, root: str, prefix: str = "warehouse",
                 register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.register = register
        self._schemas: dict = {}

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_databases(self, layers) -> None:
        if not self.register:
            return
        with _CATALOG_LOCK:
            for layer in layers:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                               f"LOCATION '{self.root}/{layer}'")

    def replace(self, df: DataFrame, layer: str, name: str) -> int:
        """Overwrite table ``layer.name`` with ``df``; return the rows written."""
        obs = Observation(f"{layer}.{name}.{uuid.uuid4().hex[:8]}")
        path = self.path(layer, name)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        rows = int(obs.get["rows"])
        self._schemas[(layer, name)] = df.schema
        if self.register:
            table = f"`{self.database(layer)}`.`{name}`"
            # Re-pointing a name is two catalog calls; concurrent loads must not interleave them.
            with _CATALOG_LOCK:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.catalog.createTable(f"{self.database(layer)}.{name}", path=path,
                                               source="parquet", schema=df.schema)
        log.info("wrote %s.%s: %d rows", layer, name, rows)
        return rows

    def read(self, layer: str, name: str) -> DataFrame:
        schema = self._schemas.get((layer, name))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(layer, name))


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store, ...)."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of the file at ``path``, or of all files below it."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p):
        return []
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def committed_partitions(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """Values of ``column`` whose partition folder under ``table_path`` finished its commit."""
    fs, p = _filesystem(spark, table_path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                values.append(name[len(prefix):])
    return sorted(values)


def mark_committed(spark: SparkSession, table_path: str, column: str) -> None:
    """Give every partition folder of a table written in one job its own commit marker."""
    fs, p = _filesystem(spark, table_path)
    if not fs.exists(p):
        return
    prefix = f"{column}="
    for status in fs.listStatus(p):
        if status.isDirectory() and status.getPath().getName().startswith(prefix):
            marker = status.getPath().suffix("/_SUCCESS")
            if not fs.exists(marker):
                fs.create(marker, False).close()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def create_marker(spark: SparkSession, folder: str) -> None:
    """Write a commit marker into ``folder`` if it exists and has none."""
    fs, p = _filesystem(spark, folder)
    marker = p.suffix("/_SUCCESS")
    if fs.exists(p) and not fs.exists(marker):
        fs.create(marker, False).close()


def plain_partitions(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """Values of ``column`` that have a partition folder under ``table_path``."""
    fs, p = _filesystem(spark, table_path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, p = _filesystem(spark, folder)
    fs.delete(p, True)
