"""Find texts that are a few edits apart, without comparing all with all.

If two texts are at most k edits apart and the shorter is cut into k + 1 pieces, one piece is
untouched: the longer text holds it, moved by k characters at most.  Texts are joined on such pieces and
only then compared, so the result is complete.  An edit is one character inserted, deleted or replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _numbers(start: Column | int, stop: Column | int) -> Column:
    start, stop = (F.lit(x).cast("int") if isinstance(x, int) else x.cast("int") for x in (start, stop))
    return F.when(start <= stop, F.sequence(start, stop))


def near_texts(df: DataFrame, id_col: str, text_col: str, allowed: Callable[[Column], Column],
               same: Sequence[str] = ()) -> DataFrame:
    """Pairs (one, other, edits) of ids whose texts are close enough; each pair comes once.

    ``allowed`` gives the edits that two texts may be apart, from the length of the shorter one; it must not
    fall with the length.  Both texts must agree in the columns ``same``.  Ids must be unique; NULL texts match nothing.
    """
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *same,
                      F.char_length(text_col).alias("length")).where(F.col("text").isNotNull())
    edits = allowed(F.col("short")).cast("int")

    def begin(part: Column) -> Column:
        return F.floor(part * F.col("short") / (F.col("k") + 1)).cast("int")

    def pieces(side: DataFrame, moves: Column) -> DataFrame:
        width = begin(F.col("part") + 1) - begin(F.col("part"))
        at = begin(F.col("part")) + F.col("move")
        return (side.withColumn("part", F.explode(_numbers(0, F.col("k")))).withColumn("move", F.explode(moves))
                .where((at >= 0) & (at + width <= F.col("length")))
                .withColumn("piece", F.substring("text", at + 1, width)).drop("move", "k"))

    shorter = pieces(texts.withColumn("short", F.col("length")).withColumn("k", edits), _numbers(0, 0))
    longest = texts.withColumn("short", F.col("length")).withColumn("k", edits)
    lengths = _numbers(F.greatest(F.lit(0), F.col("length") - F.col("k")), F.col("length"))
    longer = longest.withColumn("short", F.explode(lengths)).withColumn("k", edits).where(
        F.col("length") - F.col("short") <= F.col("k"))
    keys = [*same, "short", "part", "piece"]
    met = (shorter.select(*keys, F.col("id").alias("one"), F.col("text").alias("one_text"))
           .join(pieces(longer, _numbers(-F.col("k"), F.col("k"))).select(
               *keys, F.col("id").alias("other"), F.col("text").alias("other_text"), "length"), keys)
           .where((F.col("short") < F.col("length")) | (F.col("one") < F.col("other"))))
    found = met.withColumn("edits", F.levenshtein("one_text", "other_text")).where(F.col("edits") <= edits)
    return found.select("one", "other", "edits").distinct()
