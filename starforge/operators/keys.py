"""Dense surrogate keys without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task.  ``assign_dense_keys`` gives the same numbers at scale:

1. sort globally (range partitioning plus a sort inside each partition) and
   write a reliable checkpoint, because range bounds are sampled and could
   differ between two evaluations;
2. count the rows of each range partition (one small row per partition);
3. number each row as its partition's running offset plus its position inside
   the partition, taken from ``monotonically_increasing_id``.

The only values brought to the driver are the per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_dense_keys(df: DataFrame, order: Sequence[Column], name: str,
                      offset: int = 0) -> DataFrame:
    """Add ``name`` = offset + 1..N in ``order`` (a total order), as BIGINT, first column."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.orderBy(*order).checkpoint(eager=True)
    positioned = ranged.select(
        F.spark_partition_id().alias("__part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS)).alias("__pos"),
        *[F.col(f"`{c}`") for c in ranged.columns])
    counts = sorted((r["__part"], r["count"]) for r in
                    positioned.groupBy("__part").count().collect())
    starts, running = [], offset
    for part, n in counts:
        starts.append((part, running))
        running += n
    starts_df = spark.createDataFrame(starts or [(0, offset)], "__part INT, __start LONG")
    keyed = positioned.join(F.broadcast(starts_df), "__part")
    return keyed.select((F.col("__start") + F.col("__pos") + F.lit(1)).cast("long").alias(name),
                        *[F.col(f"`{c}`") for c in ranged.columns])


# Row sets up to this size are numbered in one sorted partition.
SMALL_NUMBERING_LIMIT = 1_000_000


def number_rows(df: DataFrame, order: Sequence[Column], name: str, offset: int = 0,
                small_limit: int = SMALL_NUMBERING_LIMIT, checkpoint_first: bool = True) -> DataFrame:
    """``assign_dense_keys`` that skips the range checkpoint for small inputs.

    ``df`` is written to a reliable checkpoint (unless ``checkpoint_first`` is
    false because its lineage is already cheap) and counted.  At most
    ``small_limit`` rows are numbered by one window sort, which is bounded by
    that limit; larger inputs use the distributed numbering.
    """
    if checkpoint_first:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.count()
    if n == 0:
        return df.select(F.lit(None).cast("long").alias(name), *[F.col(f"`{c}`") for c in df.columns])
    if n > small_limit:
        return assign_dense_keys(df, order, name, offset)
    w = Window.orderBy(*order)
    return df.select((F.row_number().over(w) + F.lit(offset)).cast("long").alias(name),
                     *[F.col(f"`{c}`") for c in df.columns])
