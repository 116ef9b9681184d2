"""What a session has derived from a folder's feeds, kept until one of their files changes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from starforge.sources.feeds import feed_path
from starforge.sources.tables import list_files, path_exists

Tables = TypeVar("Tables")


class DerivedTables(Generic[Tables]):
    """One set of tables (with a ``root`` folder) per session and source folder."""

    def __init__(self, feeds: Iterable[str]):
        self.feeds = tuple(feeds)
        self._kept: dict[tuple[str, str], tuple[list, Tables]] = {}
        self._lock = threading.RLock()

    def state(self, spark: SparkSession, source_dir: str) -> list[tuple[str, int, int]]:
        """Path, size and modification time of every file of the feeds."""
        return [file for feed in self.feeds
                for file in list_files(spark, feed_path(source_dir, feed, "parquet"))]

    def keep(self, spark: SparkSession, source_dir: str, state: list, tables: Tables) -> Tables:
        """Let later readers use tables built from the feeds as they were in ``state``."""
        with self._lock:
            self._kept[(spark.sparkContext.applicationId, source_dir.rstrip("/"))] = (state, tables)
        return tables

    def get(self, spark: SparkSession, source_dir: str, build: Callable[[], Tables]) -> Tables:
        """The kept tables, built anew if a feed has changed or their folder is gone."""
        with self._lock:
            state = self.state(spark, source_dir)
            kept = self._kept.get((spark.sparkContext.applicationId, source_dir.rstrip("/")))
            if kept and kept[0] == state and path_exists(spark, kept[1].root):
                return kept[1]
            return self.keep(spark, source_dir, state, build())
