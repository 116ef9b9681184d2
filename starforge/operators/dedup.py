"""Keep one row per key.

``latest_per_key`` numbers rows within each key and keeps the first.  Spark
plans a filter on ``row_number() == 1`` as a ``WindowGroupLimit`` that runs
before the shuffle as well as after it, so a key holding a large share of the
rows sends at most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (give a total order for a stable result)."""
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))
