"""Effective-dated versions: rebuild end dates from the next version's start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_dense_keys


def derive_end_dates(df: DataFrame, keys: Sequence[str], start: str, end: str,
                     order: Sequence[Column]) -> DataFrame:
    """Set ``end`` to the next version's ``start`` minus one day, NULL for the last version.

    ``order`` ranks the versions of one key (start date first, then tie breakers).  Rows
    without a key count as versions of one key, of which there may be many; so all rows are
    numbered in order across tasks, and each takes the start of the next number.
    """
    by_key = [F.col(f"`{k}`").asc_nulls_first() for k in keys]
    numbered = assign_dense_keys(df, [*by_key, *order], "__at")
    following = numbered.select((F.col("__at") - 1).alias("__at"), F.col(start).alias("__next"),
                                F.struct(*[F.col(f"`{k}`") for k in keys]).alias("__key"))
    own = F.struct(*[F.col(f"`{k}`") for k in keys])
    return (numbered.join(following, "__at", "left")
            .withColumn(end, F.when(own.eqNullSafe(F.col("__key")), F.date_sub("__next", 1)))
            .select(*[f"`{c}`" for c in df.columns]))
