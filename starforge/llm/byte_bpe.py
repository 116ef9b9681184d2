"""Encode texts of any length with a byte-level BPE vocabulary, and decode the ids.

A long text is cut into chunks that overlap.  Each chunk is split into pre-tokens
by itself, in parallel.  A chunk that starts in the middle of a word begins with
wrong boundaries, but splitting depends only on what follows, so from the first
boundary that it shares with the chunk before it, all its boundaries are right.
There the chunks are stitched, and the pieces between the stitches are encoded.
If two chunks share no boundary in their overlap (an unbroken run longer than
the overlap), the whole text is joined again and encoded at once.  Decoding
concatenates the raw bytes of the tokens, so characters split between tokens,
or between pieces, come back whole.

A NULL or empty text has no ids and decodes to no bytes.  Long rows are numbered before
they are cut, so rows that share an id, or have none, stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.staging import Staging
from starforge.llm.vocabulary import SPLIT_PATTERN, encoding, ranks_path, ship_ranks

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 1_024


def id_lists(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow list column from one array of ids per row."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(
        np.concatenate(rows) if rows else np.empty(0, np.int32), pa.int32()))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that keep a worker's memory low."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def boundaries(text: str, pattern: regex.Pattern, start: int, stop: int) -> list[int]:
    """Where pre-tokens begin between two offsets of a chunk.

    The end of the chunk is never one: the last pre-token may continue behind it.
    """
    return [m.start() for m in pattern.finditer(text) if start <= m.start() < stop]


def encode_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None, pattern: str = SPLIT_PATTERN,
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row per input row: ``id_col`` and ``ids``, the token ids of the whole text.

    ``vocabulary`` is the path of a rank file, by default the multilingual one in the
    folder named by TOKENIZER_DIR.  ``chunk_chars`` must be at least twice ``overlap_chars``.
    """
    ranks = ship_ranks(df.sparkSession, vocabulary or ranks_path())
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    is_long = F.char_length("text") > chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks, pattern)
        for batch in small_batches(batches):
            ids = [np.array(encoder.encode_ordinary(text.as_py()), np.int32)
                   for text in batch.column(batch.schema.get_field_index("text"))]
            names = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), id_lists(ids)],
                                             [*names, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, starts = batch.column(1)[row].as_py(), []
                starts = list(range(0, len(text), chunk_chars))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.repeat(row, len(starts))), pa.array(starts, pa.int64()),
                     pa.array([text[s:s + chunk_chars + overlap_chars] for s in starts],
                              batch.column(1).type)], ["id", "start", "text"])

    def pretokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = regex.compile(pattern)
        for batch in small_batches(batches, 64):
            head, tail = [], []
            for start, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = boundaries(text, compiled, 0, len(text))
                head.append([start + at for at in found if at < overlap_chars])
                tail.append([start + at for at in found if at >= chunk_chars])
            offsets = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(head, offsets), pa.array(tail, offsets)],
                [*batch.schema.names, "head", "tail"])

    def rejoin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks, pattern)
        for batch in small_batches(batches, 16):
            texts = (sorted((p["start"], p["text"]) for p in pieces)
                     for pieces in batch.column(1).to_pylist())
            ids = [np.array(encoder.encode_ordinary("".join(t for _, t in parts)), np.int32)
                   for parts in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), id_lists(ids)], ["id", "ids"])

    short = rows.where(~is_long).mapInArrow(encode, f"id {id_type}, ids array<int>")

    # Written, so that a row keeps its number if a task runs again.
    numbered = Staging(df.sparkSession, "long-texts").write(rows.where(is_long).select(
        F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"), "numbered")
    id_type = numbered.schema["id"].dataType.simpleString()
    chunks = (numbered.mapInArrow(cut, f"id {id_type}, start long, text string")
              .repartition("id", "start")
              .mapInArrow(pretokenise, f"id {id_type}, start long, text string, "
                                       "head array<long>, tail array<long>"))
    in_text = Window.partitionBy("id").orderBy("start")
    follows = F.lead("head").over(in_text)
    stitched = (chunks
                .withColumn("stop", F.array_min(F.array_intersect("tail", follows)))
                .withColumn("open", follows.isNotNull() & F.col("stop").isNull())
                .withColumn("begin", F.coalesce(F.lag("stop").over(in_text), F.col("start")))
                .withColumn("whole", F.max("open").over(Window.partitionBy("id"))))
    pieces = stitched.where(~F.col("whole")).select("id", "start", F.substring(
        "text", (F.col("begin") - F.col("start") + 1).cast("int"),
        F.coalesce(F.col("stop") - F.col("begin"), F.char_length("text")).cast("int")).alias("text"))
    stitched_ids = (pieces.mapInArrow(encode, f"id {id_type}, start long, ids array<int>")
                    .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "ids")))
                                       .alias("pieces"))
                    .select("id", F.flatten("pieces.ids").alias("ids")))
    unstitched = (stitched.where("whole")
                  .select("id", "start", F.substring("text", F.lit(1), F.lit(chunk_chars)).alias("text"))
                  .groupBy("id").agg(F.collect_list(F.struct("start", "text")).alias("pieces"))
                  .mapInArrow(rejoin, f"id {id_type}, ids array<int>"))
    long = stitched_ids.unionByName(unstitched).select("id.id", "ids")
    return short.unionByName(long).select(F.col("id").alias(id_col), "ids")


def decode_ids(df: DataFrame, id_col: str = "doc_id", ids_col: str = "ids",
               vocabulary: str | None = None) -> DataFrame:
    """``df`` with the column ``decoded``: the raw bytes of its tokens, one after the other."""
    ranks = ship_ranks(df.sparkSession, vocabulary or ranks_path())
    place = df.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in small_batches(batches):
            decoded = [encoder.decode_bytes(ids.values.to_numpy()) if ids.is_valid else b""
                       for ids in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(decode, f"{fields}, decoded binary")
