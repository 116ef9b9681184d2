"""Numbers for rows that come without an id, so that they take part in joins by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.staging import Staging


def number_missing_ids(df: DataFrame, id_col: str, staging: Staging) -> tuple[DataFrame, int | None]:
    """``df`` with ids above all others for rows whose id is NULL, and the largest id before.

    The second value is None if no id is missing.  Ids are 64-bit integers.  Only the rows
    without one are written to ``staging``, where they keep their numbers.
    """
    last, missing = df.agg(F.max(id_col), F.count_if(F.col(id_col).isNull())).first()
    if not missing:
        return df, None
    last = 0 if last is None else last
    numbered = staging.write(df.where(F.col(id_col).isNull()).withColumn(
        id_col, F.lit(last).cast("long") + 1 + F.monotonically_increasing_id()), "numbered")
    return df.where(F.col(id_col).isNotNull()).unionByName(numbered), last


def given(ids: Column, last: int | None) -> Column:
    """``ids`` with NULL again for those that ``number_missing_ids`` made up."""
    return ids if last is None else F.when(ids <= last, ids)
