"""Joins of facts to dimensions.

A dimension is broadcast only after its rows and their size have been checked against
limits, which keeps the large fact side from shuffling at all, so a hot key
(one product on a tenth of all lines) never concentrates in one task.  Above
the limit the join falls back to a shuffled join on (key, salt): fact rows
whose key is NULL can never match, so they get a salt from a hash of the row
and spread over many shuffle partitions instead of piling into the one that
NULL hashes to; every other row, and every dimension row, has salt 0.
Adaptive execution splits what skew remains in matched keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimensions up to this many rows are broadcast to every task.  A broadcast passes through the
# driver, and a load makes several, so the limits are what the driver can take many times over.
BROADCAST_ROW_LIMIT = 500_000
# ... if their values take at most this many bytes.
BROADCAST_BYTE_LIMIT = 16_000_000
# Shuffle spread of fact rows with a NULL join key in a shuffled join.
NULL_KEY_SALTS = 512


def value_bytes(df: DataFrame) -> Column:
    """About how many bytes the values of a row take."""
    fixed = sum(8 for field in df.schema if isinstance(field.dataType, T.AtomicType)
                and not isinstance(field.dataType, (T.StringType, T.BinaryType)))
    total = F.lit(fixed).cast("long")
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.to_json(value)
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            continue
        total = total + F.coalesce(F.octet_length(value), F.lit(0))
    return total


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                      byte_limit: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """``df`` for the small side of a join, and whether it is within both limits.

    Within them it is broadcast; else the join is a shuffled one, whatever size Spark estimates.
    """
    rows, size = df.agg(F.count(F.lit(1)), F.sum(value_bytes(df))).first()
    small = rows <= row_limit and (size or 0) <= byte_limit
    return _broadcast_or_shuffled(df, small), small


def _broadcast_or_shuffled(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df.hint("merge")


def null_key_salt(df: DataFrame, key: str) -> Column:
    """0 for rows with a key; for NULL keys a spread taken from a hash of the whole row."""
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return (F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(NULL_KEY_SALTS)))
            .otherwise(F.lit(0)).cast("long"))


def matchable_salt(key: str) -> Column:
    """The dimension side's salt: 0 for every row that can match.

    Not a literal, so the optimizer keeps the salt as a join key instead of
    folding it into a filter after the join.
    """
    return F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long")


def left_join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                        columns: Sequence[str], row_limit: int = BROADCAST_ROW_LIMIT,
                        known_rows: int | None = None) -> DataFrame:
    """Left-join ``columns`` of ``dim`` to ``fact`` on ``fact_key = dim_key``.

    Unmatched facts keep NULLs; a fact matching several dimension rows is
    repeated once per match.  ``known_rows`` is the dimension's row count when
    the caller already has it.
    """
    right = dim.select(F.col(dim_key).alias("__jk"), *[F.col(c) for c in columns])
    if known_rows is None:
        right, small = bounded_broadcast(right, row_limit)
    else:
        small = known_rows <= row_limit
        right = _broadcast_or_shuffled(right, small)
    if small:
        return (fact.join(right, fact[fact_key] == right["__jk"], "left").drop("__jk"))
    salted = fact.withColumn("__salt", null_key_salt(fact, fact_key))
    right = right.withColumn("__rsalt", matchable_salt("__jk"))
    cond = (salted[fact_key] == right["__jk"]) & (salted["__salt"] == right["__rsalt"])
    return salted.join(right, cond, "left").drop("__jk", "__salt", "__rsalt")


def inner_join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                         row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner join for reports; a dimension within the row limit is broadcast."""
    right, _ = bounded_broadcast(dim, row_limit)
    return fact.join(right, on, "inner")
