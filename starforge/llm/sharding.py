"""Deal rows into shards by a reproducible shuffle that can be computed for any row.

Rows are numbered 0 to n-1 in the order of their key.  A Feistel permutation
keyed by a seed maps the row number to a position among the same n numbers;
position p lies in shard ``p mod shards`` at slot ``p div shards``.  Shard sizes
differ by one row at most, slots have no gaps, and the place of a row follows
from its number, n and the seed alone, without looking at any other row.

The permutation works on pairs (left, right) of numbers below the side, the root of
n rounded up, so its domain is slightly larger than n.  Results outside are
permuted again until they fall inside (cycle walking).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import assign_dense_keys

ROUNDS = 6


def feistel(number: Column, side: int, seed: int) -> Column:
    """Permute the numbers 0 to side*side-1."""
    width = F.lit(side).cast("long")

    def one_round(state: Column, turn: Column) -> Column:
        mixed = F.pmod(F.xxhash64(F.lit(seed), turn, state["right"]), width)
        return F.struct(state["right"].alias("left"),
                        F.pmod(state["left"] + mixed, width).alias("right"))

    start = F.struct(F.floor(number / width).cast("long").alias("left"),
                     F.pmod(number, width).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round,
                       lambda state: state["left"] * width + state["right"])


def walk_steps(spark: SparkSession, rows: int, side: int, seed: int) -> int:
    """The longest walk from a number outside 0 to rows-1 back inside.

    Only the numbers from ``rows`` to side*side-1 are looked at, at most twice the side.  One that
    comes back to itself lies on a cycle that no row enters.
    """
    def over(walk: Column) -> Column:
        return (walk["at"] < rows) | ((walk["steps"] > 0) & (walk["at"] == F.col("id")))

    tries = 16
    while True:
        walked = F.aggregate(
            F.sequence(F.lit(1), F.lit(tries)),
            F.struct(F.col("id").alias("at"), F.lit(0).cast("long").alias("steps")),
            lambda walk, _: F.when(over(walk), walk).otherwise(
                F.struct(feistel(walk["at"], side, seed).alias("at"),
                         (walk["steps"] + 1).alias("steps"))))
        walks = spark.range(rows, side * side).select("id", walked.alias("walk"))
        longest, ended = walks.agg(F.max(F.when(F.col("walk.at") < rows, F.col("walk.steps"))),
                                   F.bool_and(over(F.col("walk")))).first()
        if ended is not False:
            return int(longest or 0)
        tries *= 2


def permuted(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """The position of row ``number`` (0 to rows-1) in the shuffle of ``rows`` rows."""
    if not rows:
        return number
    side = math.isqrt(rows - 1) + 1
    steps = walk_steps(spark, rows, side, seed)
    first = feistel(number, side, seed)
    if not steps:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first,
                       lambda at, _: F.when(at < rows, at).otherwise(feistel(at, side, seed)))


def deal_into_shards(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                     seed: int = 20240229) -> DataFrame:
    """One row per input row: ``id_col``, size, text_crc32, row_number, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 8 for a record header; the checksum
    lets a reader verify the text.  A NULL text counts as empty.  Rows that share
    an id, and rows with a NULL id (first), are numbered by size and checksum;
    rows equal in all of these are interchangeable.  An empty table gives no rows.
    """
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = df.select(F.col(id_col), (F.octet_length(content) + 8).cast("long").alias("size"),
                     F.crc32(content).alias("text_crc32"))
    order = [F.col(f"`{id_col}`").asc_nulls_first(), F.col("size"), F.col("text_crc32")]
    numbered = assign_dense_keys(rows, order, "row_number", offset=-1)
    total = numbered.agg(F.max("row_number")).first()[0]
    position = permuted(df.sparkSession, F.col("row_number"), 0 if total is None else total + 1, seed)
    return (numbered.withColumn("position", position)
            .select(F.col(f"`{id_col}`"), "size", "text_crc32", "row_number",
                    F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("position") / shards).cast("long").alias("slot")))
