"""Data-quality checks as DataFrames of violations (an empty result means clean)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values that repeat or are NULL, with their row counts (NULL is one group)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where((F.col(count_name) > 1) | F.col(key).isNull()))


def check_duplicates(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values on more than one row; a single NULL passes."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_untrimmed(df: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose text carries leading or trailing spaces."""
    parts = [df.where(F.col(c) != F.trim(F.col(c)))
             .select(*ids, F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_domain(df: DataFrame, columns: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """The value combinations that occur, with how often."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Total rows, distinct non-NULL keys and non-NULL keys; equal when the key is a grain."""
    return df.agg(F.count(F.lit(1)).alias("total_records"),
                  F.count_distinct(key).alias("distinct_orders"),
                  F.count(key).alias("non_null_orders"))


def compare_totals(left: DataFrame, right: DataFrame, key: str, value: str,
                   left_name: str, right_name: str) -> DataFrame:
    """Match two per-key totals (NULL keys match each other) and show ``right - left``."""
    l = left.select(F.col(key).alias("__lk"), F.col(value).alias(left_name))
    r = right.select(F.col(key).alias("__rk"), F.col(value).alias(right_name))
    joined = l.join(r, l["__lk"].eqNullSafe(r["__rk"]), "full_outer")
    return joined.select(F.coalesce("__lk", "__rk").alias(key), left_name, right_name,
                         (F.col(right_name) - F.col(left_name)).alias("difference"))


def rule_counts(df: DataFrame, rules: dict[str, Column], name: str = "rule",
                count_name: str = "line_count") -> DataFrame:
    """One row per named rule with the number of rows it applies to (0 allowed), in one pass."""
    totals = df.agg(*[F.count(F.when(cond, 1)).alias(f"__r{i}") for i, cond in enumerate(rules.values())])
    stack = ", ".join(f"'{rule}', __r{i}" for i, rule in enumerate(rules))
    return totals.selectExpr(f"stack({len(rules)}, {stack}) as ({name}, {count_name})")
