"""Drop most rows of a large table that a later join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Places of the filter: 2^25 bits, 4 MB at any size of the tables.
PLACES = 1 << 25
_BLOCK = 32_768  # bits of one bitmap of Spark's bitmap functions


def _marked(df: DataFrame, id_col: str, members: DataFrame) -> DataFrame:
    """``df`` with ``__likely``: whether some member has the row's place in the filter."""
    at = F.pmod(F.xxhash64(F.col(id_col)), F.lit(PLACES))
    block, bit = F.floor(at / _BLOCK).cast("long"), F.pmod(at, F.lit(_BLOCK))
    taken = (members.select(block.alias("__block"), bit.alias("bit"))
             .groupBy("__block").agg(F.bitmap_construct_agg("bit").alias("__bits")))
    octet = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = octet.bitwiseAND(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]),
                                           F.pmod(bit, F.lit(8)).cast("int") + 1)) != 0
    return (df.withColumn("__block", block).join(F.broadcast(taken), "__block", "left")
            .withColumn("__likely", F.coalesce(is_set, F.lit(False))).drop("__block", "__bits"))


def likely_members(df: DataFrame, id_col: str, members: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id is in ``members`` (same column), and a few others.

    Ids are hashed to a fixed number of places; a row stays if a member has its place.
    With many more members than places nearly all rows stay, which costs time but
    loses nothing.
    """
    return _marked(df, id_col, members).where("__likely").drop("__likely")


def without_members(df: DataFrame, id_col: str, members: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id is not in ``members``; only likely members are shuffled."""
    marked = _marked(df, id_col, members)
    checked = marked.where("__likely").join(members.select(id_col), id_col, "left_anti")
    return marked.where("NOT __likely").unionByName(checked).select(*[f"`{c}`" for c in df.columns])
