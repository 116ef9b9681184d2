"""Find licenses and license notices in texts.

Texts and the known passages are compared as shingles of five words.  Overlapping windows
slide over a text, and two min-hash bands sum each up: its smallest and its largest shingle hash.
A passage is stored with the bands of its windows at every offset, so a text window that lies inside a copy has the
same bands for certain, and a window where one word in twenty was changed collides in six cases of seven.
Windows are sized to the passages: 16 shingles for long ones, 4 for sentences; passages of less than
seven shingles have windows of a single one.  Bands that collide retrieve licenses, and only
these are verified: all passages of one way to state the license must be in the text
with at least 80 hundredths of their shingles.

A NULL or empty text has no licenses.  Each repeated row gets its own result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.expressions import let
from starforge.llm.license_texts import CONTAINED_IN, LICENSES

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# Shingles in a window, and in the shortest passage that is looked up by such windows.  A copy of
# that length holds a whole text window even if an edit at one end cost it a fifth.
WINDOWS = {16: 29, 4: 7, 1: 1}


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a word is a run of letters or of digits and letters."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda w: F.when(F.size(w) < SHINGLE_WORDS, F.array().cast("array<bigint>"))
               .otherwise(F.transform(F.sequence(F.lit(1), F.size(w) - (SHINGLE_WORDS - 1)),
                                      lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))))


def window_bands(hashes: Column, size: int, step: int) -> Column:
    """The smallest and the largest hash of every window of ``size`` shingles, ``step`` apart."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(step))
    return F.concat(F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, size))),
                    F.transform(starts, lambda i: F.array_max(F.slice(hashes, i, size))))


def passage_shingles(spark: SparkSession, passages: Sequence[str]) -> dict[str, list[int]]:
    """The shingle hashes of each passage, in order."""
    rows = spark.createDataFrame([(p,) for p in passages], "text string")
    return {r["text"]: r["hashes"] for r in rows.select("text", shingles(F.col("text")).alias("hashes")).collect()}


def passage_bands(hashes: Sequence[int]) -> set[int]:
    """The bands of a passage's windows at every offset."""
    size = next(size for size, least in WINDOWS.items() if len(hashes) >= least)
    windows = [hashes[i:i + size] for i in range(len(hashes) - size + 1)]
    return {band for window in windows for band in (min(window), max(window))}


def numbers(values: Sequence[int] | set[int]) -> Column:
    """A constant array."""
    return F.expr(f"array({', '.join(f'{v}L' for v in sorted(set(values)))})")


def find_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  licenses: Mapping[str, list[list[str]]] | None = None,
                  contained_in: Mapping[str, list[str]] | None = None) -> DataFrame:
    """One row per input row: ``id_col`` and ``licenses``, an array of structs sorted by name.

    A struct holds the ``license``, the ``percent`` of its shingles that the text contains (the least
    over the passages), and ``first_word``, the number of the word (from 0) where the first known
    shingle starts.  ``licenses`` gives each name the ways to state it, each a list of passages of
    five words or more; ``contained_in`` names the licenses that a license is not reported beside.
    """
    known = LICENSES if licenses is None else licenses
    larger = (CONTAINED_IN if licenses is None else {}) if contained_in is None else contained_in
    hashes_of = passage_shingles(df.sparkSession, sorted({p for ways in known.values() for way in ways for p in way}))
    bands_of = {passage: passage_bands(hashes) for passage, hashes in hashes_of.items()}

    def common(hashes: Column, passage: str) -> Column:
        return F.array_intersect(hashes, numbers(hashes_of[passage]))

    def stated(hashes: Column, hits: Column, way: list[str]) -> Column:
        """How well, and from which word on, a text states a license in one way; NULL if it doesn't."""
        percent = F.least(*[F.floor(F.size(common(hashes, p)) * 100 / len(set(hashes_of[p]))).cast("int")
                            for p in way], F.lit(100))
        first = F.array_position(hashes, F.get(common(hashes, way[0]), F.lit(0)))
        return F.when(F.arrays_overlap(hits, numbers(bands_of[way[0]])), let(
            percent, lambda p: F.when(p >= LEAST_PERCENT, F.struct(p.alias("percent"), (-first).alias("first")))))

    def verify(hashes: Column, hits: Column) -> Column:
        found = []
        for name, ways in sorted(known.items()):
            best = F.array_max(F.array(*[stated(hashes, hits, way) for way in ways]))
            found.append(let(best, lambda b: F.when(b.isNotNull(), F.struct(
                F.lit(name).alias("license"), b["percent"].alias("percent"),
                (-b["first"] - 1).cast("long").alias("first_word")))))
        return let(F.array_compact(F.array(*found)), lambda all_found: F.filter(all_found, lambda m: ~reduce(
            lambda a, b: a | b, [(m["license"] == name) & F.exists(all_found, lambda x: x["license"].isin(others))
                                 for name, others in larger.items()], F.lit(False))))

    def search(hashes: Column) -> Column:
        hits = []
        for size in WINDOWS:
            wanted = {band for passage, bands in bands_of.items() for band in bands
                      if len(hashes_of[passage]) >= WINDOWS[size]
                      and not any(len(hashes_of[passage]) >= WINDOWS[s] for s in WINDOWS if s > size)}
            if wanted:
                bands = hashes if size == 1 else window_bands(hashes, size, size // 2)
                hits.append(F.array_intersect(bands, numbers(wanted)))
        return let(F.concat(*hits), lambda h: F.when(F.size(h) > 0, verify(hashes, h)).otherwise(
            F.array().cast("array<struct<license: string, percent: int, first_word: bigint>>")))

    return df.select(F.col(id_col), let(shingles(F.col(text_col)), search).alias("licenses"))
