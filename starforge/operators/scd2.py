"""Type-2 slowly changing dimensions without MERGE.

``scd2_apply`` computes the next version of a dimension from its current
contents and one staged batch with a single full outer join of the current
rows against the staged rows:

* a current row whose key is staged with a changed tracked attribute is
  expired (flag 'N', end date = today); everything else about it is kept;
* a staged key without a current row (new, or just expired) gets a new
  current row valid from today to the open-end date;
* keys absent from the batch and unchanged keys are untouched, nothing is
  deleted, and existing surrogate keys never change.

New rows get surrogate keys after the largest existing one, in business-key
order.  The caller writes the result as a new table version; the result
carries a ``change`` column ('kept', 'expired', 'inserted') for counting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import utc_instant
from starforge.operators.dedup import latest_per_key
from starforge.operators.keys import number_rows
from starforge.session import checkpoint_root

OPEN_END = date(3000, 1, 1)


def scd2_stage(batch: DataFrame, key: str, tracked: Sequence[str],
               order: Sequence, on_conflict: str = "latest") -> DataFrame:
    """The (key, tracked attributes) rows a batch stages.

    ``latest`` keeps one row per key, its first row under ``order``;
    ``keep_all`` keeps every distinct combination, so a key staged with two
    attribute sets inserts two current versions.
    """
    if on_conflict == "keep_all":
        return batch.select(key, *tracked).distinct()
    if on_conflict != "latest":
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    return latest_per_key(batch, [key], order).select(key, *tracked)


def scd2_apply(dim: DataFrame, staged: DataFrame, key: str, tracked: Sequence[str],
               now: datetime, today: date, surrogate: str = "Product_SK",
               null_safe: bool = False, max_key: int | None = None) -> DataFrame:
    """The next dimension version after applying ``staged`` (see the module docstring).

    A change is an attribute whose old and new values are both non-NULL and
    differ; with ``null_safe`` a move to or from NULL counts too.  A NULL
    staged key never matches, so it always inserts a new row.  ``max_key`` is
    the largest surrogate key in ``dim`` when the caller already knows it.
    """
    is_current = F.coalesce(F.col("is_current") == "Y", F.lit(False))
    current = dim.where(is_current).withColumn("__cur", F.lit(True))
    history = dim.where(~is_current).withColumn("change", F.lit("kept"))
    s = staged.select(F.col(key).alias("__s_key"),
                      *[F.col(t).alias(f"__s_{t}") for t in tracked]).withColumn("__stg", F.lit(True))
    joined = current.join(s, current[key] == s["__s_key"], "full_outer")
    diffs = [(~F.col(t).eqNullSafe(F.col(f"__s_{t}"))) if null_safe
             else (F.col(t) != F.col(f"__s_{t}")) for t in tracked]
    changed = F.coalesce(diffs[0] if len(diffs) == 1 else _any(diffs), F.lit(False))
    both = F.col("__cur").isNotNull() & F.col("__stg").isNotNull()
    # Written once, so the staging and the join are not recomputed for each use below.
    checkpoint_root(dim.sparkSession)
    classified = joined.withColumn("__expire", both & changed).checkpoint(eager=True)

    dim_cols = list(dim.columns)
    expire = F.col("__expire")
    expired_values = {"is_current": F.lit("N"), "end_date": F.lit(today)}
    old_rows = classified.where(F.col("__cur").isNotNull()).select(
        *[F.when(expire, expired_values[c]).otherwise(F.col(c)).alias(c) if c in expired_values
          else F.col(c) for c in dim_cols],
        F.when(expire, "expired").otherwise("kept").alias("change"))

    inserts = classified.where(F.col("__stg").isNotNull()
                               & (F.col("__cur").isNull() | expire)).select(
        F.col("__s_key").alias(key), *[F.col(f"__s_{t}").alias(t) for t in tracked])
    if max_key is None:
        max_key = dim.agg(F.max(surrogate)).first()[0] or 0
    order = [F.col(key).asc_nulls_first()] + [F.col(t).asc_nulls_first() for t in tracked]
    keyed = number_rows(inserts, order, surrogate, offset=int(max_key), checkpoint_first=False)
    new_values = {"is_current": F.lit("Y"), "processed_date": utc_instant(now),
                  "start_date": F.lit(today), "end_date": F.lit(OPEN_END)}
    passed = {surrogate, key, *tracked}
    new_rows = keyed.select(
        *[F.col(c) if c in passed
          else new_values.get(c, F.lit(None)).cast(dim.schema[c].dataType).alias(c)
          for c in dim_cols],
        F.lit("inserted").alias("change"))
    return history.select(*dim_cols, "change").unionByName(old_rows).unionByName(new_rows)


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
