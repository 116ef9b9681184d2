"""Cut large groups into blocks, so that no task holds more than two blocks of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_block_pairs(df: DataFrame, sizes: DataFrame, keys: Sequence[str], id_col: str,
                     block_rows: int) -> DataFrame:
    """Repeat each row for every pair of blocks (low, high) of its group that it belongs to.

    ``sizes`` holds ``keys`` and ``count``, the rows of each group.  A group of up to
    ``block_rows`` rows is one block and its rows come once.  In a larger group every
    two rows still meet in exactly one pair of different blocks, or in each pair that
    their common block belongs to.
    """
    large = (sizes.where(F.col("count") > block_rows)
             .select(*keys, F.ceil(F.col("count") / block_rows).cast("long").alias("blocks")))
    blocked = (df.join(large, list(keys), "left")
               .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
               .withColumn("block", F.pmod(F.xxhash64(id_col), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return (blocked.withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other")).drop("blocks", "other"))
