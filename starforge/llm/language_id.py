"""Identify the language of texts by weighing all evidence about them.

The posterior of a language is proportional to the product of

- the likelihood of the text under a model of three-byte sequences,
- the likelihood of the declared markup language, which is right most of the time,
- the prior of the text's host: the share of the language among the host's texts,
  smoothed by that of its domain, which is smoothed by that of its address suffix, and
  that by the share in the whole table.

The shares are counted over all rows with grouped aggregations, from what the texts alone
say.  "No language" ("und") competes as evenly spread bytes with a small prior, so a text
is left without a language only if no model explains it and its declaration doesn't outweigh that.
A text without letters says nothing, and the other evidence decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.shingles import segment_sums, text_slices
from starforge.llm.staging import Staging

# Texts of each language that the model is fitted on, about; more change the accuracy little.
LANGUAGE_TEXTS = 1000
CELLS = 1 << 16
# Neighbouring sequences overlap, so a text says less than their number suggests.
TEXT_WEIGHT = 0.3
DECLARED_RIGHT = 0.9
# How many texts the prior one level up counts for.
SMOOTHING = 20.0
UNKNOWN = "und"
UNKNOWN_PRIOR = 0.01


def _cells(content: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A cell for each three bytes, in lower case and with one space on both sides of a text."""
    letters = content.astype(np.uint32)
    letters[(letters > 64) & (letters < 91)] += 32
    letters[letters < 65] = 32  # digits, signs and white space tell nothing
    before = np.concatenate([[32], letters[:-1]]).astype(np.uint32)
    after = np.concatenate([letters[1:], [32]]).astype(np.uint32)
    inner = edges[(edges > 0) & (edges < len(content))]
    before[inner], after[inner - 1] = 32, 32
    mixed = (before * np.uint32(0x9E3779B1)) ^ (letters * np.uint32(0x85EBCA6B)) ^ (
        after * np.uint32(0xC2B2AE35))
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  language_texts: int = LANGUAGE_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log likelihoods per cell.

    Every language that labels a text is learned, however rare, from all its texts or about
    ``language_texts`` of them.  Without labelled texts there are no languages.  Likelihoods are
    relative to evenly spread cells, so a positive sum speaks for the language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()).withColumn("digest", F.xxhash64("text"))
    found = (rows.groupBy("lang").agg(F.approx_count_distinct("digest").alias("texts"),
                                      F.min("digest").alias("least")).orderBy("lang").collect())
    languages = [row["lang"] for row in found]
    if not languages:
        return [], np.empty((CELLS, 0))
    shares = labelled.sparkSession.createDataFrame(
        [(row["lang"], max(1, row["texts"] // language_texts), row["least"]) for row in found],
        "lang string, every long, least long")
    # The text with the least digest makes sure that no language goes without a text.
    sample = (rows.join(F.broadcast(shares), "lang")
              .where((F.pmod("digest", "every") == 0) | (F.col("digest") == F.col("least")))
              .select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for start, stop, content, edges in text_slices(batch.column(1)):
                owner = np.repeat(langs[start:stop], np.diff(edges))
                cells = _cells(content, edges)
                for lang in set(langs[start:stop]):
                    counts[lang] = counts.get(lang, 0) + np.bincount(cells[owner == lang], minlength=CELLS)
        for lang, cells in counts.items():
            seen = np.flatnonzero(cells)
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(seen)), "cell": seen,
                                              "count": cells[seen]})

    # One row for each language and cell, whatever the size of the table.
    counted = (sample.mapInArrow(count, "lang string, cell long, count long")
               .groupBy("lang", "cell").agg(F.sum("count").alias("count")).toPandas())
    table = np.full((CELLS, len(languages)), 0.05)
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        table[own["cell"].to_numpy(), k] += own["count"].to_numpy()
    likelihoods = np.log(table / table.sum(axis=0) * CELLS)
    likelihoods[_cells(np.full(3, 32, np.uint8), np.array([0, 3]))] = 0  # blanks between words
    return languages, likelihoods


def _blend(own: Column, total: Column, above: Column) -> Column:
    return (F.coalesce(own, F.lit(0)) + SMOOTHING * above) / (F.coalesce(total, F.lit(0)) + SMOOTHING)


def identify_languages(df: DataFrame, model: tuple[list[str], np.ndarray], id_col: str, text: Column,
                       host: Column, declared: Column) -> DataFrame:
    """One row per input row: ``id_col``, lang, confidence, text_lang.

    ``host`` is a dotted name whose last part is the address suffix, or any name of a
    source; ``declared`` a language code, of which the part before a hyphen counts.  Both may be
    NULL or unknown and then say nothing.  ``text_lang`` is what the text alone says.  A model
    without languages leaves every text without one.
    """
    languages, table = model
    if not languages:
        return df.select(F.col(id_col), F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("confidence"),
                         F.lit(UNKNOWN).alias("text_lang"))
    staging = Staging(df.sparkSession, "languages")
    shipped = df.sparkSession.sparkContext.broadcast(table.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, content, edges in text_slices(batch.column(3)):
                cells = _cells(content, edges)
                sums = np.stack([segment_sums(shipped.value[cells, k].astype(np.float64), edges)
                                 for k in range(len(languages))], axis=1)
                scores = pa.ListArray.from_arrays(
                    pa.array(np.arange(stop - start + 1) * len(languages), pa.int32()),
                    pa.array(sums.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(start, stop - start) for c in batch.columns[:3]] + [scores],
                    ["id", "host", "declared", "scores"])

    rows = df.select(F.col(id_col).alias("id"), F.lower(host).alias("host"),
                     F.lower(F.substring_index(declared, "-", 1)).alias("declared"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = F.array(*[F.lit(lang) for lang in languages])
    best = F.array_max("scores")
    scored = staging.write(
        rows.mapInArrow(score, f"id {kind}, host string, declared string, scores array<double>")
        .withColumn("text_lang", F.when(best > 0, F.element_at(
            names, F.array_position("scores", best).cast("int"))).otherwise(UNKNOWN))
        .withColumn("host", F.coalesce("host", F.lit("")))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1)), "scored")

    # Counts for each host, then its domain, its suffix and the whole table.
    # Columns are named by number, as codes may differ in case only.
    columns = [f"language_{k}" for k in range(len(languages))]
    known = [F.count_if(F.col("text_lang") == lang).alias(name) for lang, name in zip(languages, columns)]
    hosts = staging.write(scored.groupBy("host", "domain", "suffix").agg(*known), "hosts")
    overall = hosts.agg(*map(F.sum, columns)).first()
    total = sum(n or 0 for n in overall)
    shares = F.array(*[F.lit(((n or 0) + 1.0) / (total + len(languages))) for n in overall])
    counts = F.array(*columns)
    prior = hosts.select("host", "domain", "suffix", counts.alias("own"))
    for level in ("suffix", "domain", "host"):
        above = (hosts.groupBy(level).agg(*[F.sum(name).alias(name) for name in columns])
                 .select(level, counts.alias("counted")))
        prior = prior.join(above, level).withColumn("above", shares if level == "suffix" else F.col("above"))
        seen = F.aggregate("counted", F.lit(0).cast("long"), lambda a, b: a + b)
        prior = prior.withColumn("above", F.zip_with(
            "counted", "above", lambda own, up: _blend(own, seen, up))).drop("counted")

    def evidence(i: Column) -> Column:
        said = F.get("scores", i) * TEXT_WEIGHT + F.log(F.get("above", i))
        wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
        return said + F.when(F.array_contains(names, F.col("declared")), F.log(F.when(
            F.get(names, i) == F.col("declared"), DECLARED_RIGHT).otherwise(wrong))).otherwise(0.0)

    weighed = scored.join(prior.select("host", "above"), "host").withColumn(
        "evidence", F.transform(F.sequence(F.lit(0), F.lit(len(languages) - 1)), evidence))
    top = F.array_max("evidence")
    weight = F.aggregate("evidence", F.lit(0.0), lambda a, e: a + F.exp(e - F.array_max("evidence")))
    against = F.when(F.array_contains(names, F.col("declared")), 1 - DECLARED_RIGHT).otherwise(1.0)
    decided = top >= F.log(UNKNOWN_PRIOR * against)
    return weighed.select(
        F.col("id").alias(id_col),
        F.when(decided, F.element_at(names, F.array_position("evidence", top).cast("int")))
        .otherwise(UNKNOWN).alias("lang"),
        F.when(decided, 1 / weight).otherwise(0.0).alias("confidence"), "text_lang")


def page_text(html: Column) -> Column:
    """The text of a page without scripts, styles and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return F.regexp_replace(bare, r"&#?\w+;", " ")
