"""Total orders for windows, numbering and top-k.

Ties are broken by the remaining columns in schema order, ascending with
NULLs first, so every ranking is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total_order(df: DataFrame, leading: Sequence[Column], exclude: Sequence[str] = ()) -> list[Column]:
    """``leading`` sort orders followed by every other column ascending, NULLs first."""
    skip = set(exclude)
    return list(leading) + [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in skip]
