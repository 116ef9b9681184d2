"""Trailing calendar windows without a single-partition sort.

A window ordered by date with no partition key sorts every row in one task.
``trailing_window`` instead lets each day send its value to the days whose
window contains it (one row per offset), aggregates per target day with a
map-side combine, and joins the result back: every step is a distributed
equi-join or aggregation, and days without rows still count as calendar days.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trailing_window(df: DataFrame, date_col: str, value_col: str, days: int,
                    include_current: bool,
                    aggregates: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Add one column per aggregate over the values of the trailing ``days`` calendar days.

    With ``include_current`` the window is ``[d - days + 1, d]``, otherwise
    ``[d - days, d - 1]``.  ``df`` should hold one row per date.  Counts over
    an empty window are 0, other aggregates NULL.
    """
    first = 0 if include_current else 1
    last = days - 1 if include_current else days
    contributions = (df.select(F.col(date_col).alias("__d"), F.col(value_col).alias("__v"),
                               F.explode(F.sequence(F.lit(first), F.lit(last))).alias("__k"))
                     .select(F.date_add("__d", F.col("__k")).alias("__target"), "__v"))
    windowed = contributions.groupBy("__target").agg(
        *[fn(F.col("__v")).alias(name) for name, fn in aggregates.items()])
    out = df.join(windowed, df[date_col] == windowed["__target"], "left").drop("__target")
    for name, fn in aggregates.items():
        if fn is F.count:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return out
