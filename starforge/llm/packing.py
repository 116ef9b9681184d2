"""Pack documents into training sequences of a fixed number of tokens.

Best-fit decreasing with conflicts: the longest document goes first, into the sequence
with the least room that still takes it and is compatible; ties go to the sequence used last.
A sequence carries one bitmap of the sources and one of the duplicate clusters it holds; a document is
compatible if it shares no bit, so no sequence repeats a text or leans on one source.  The search
goes from the tightest fit to the next larger rest until a sequence is found, else
a new one is opened.

Documents are dealt at random to tasks of bounded size, which pack independently, so only
near copies within a task can meet in a sequence.  Each document brings 16 hashes of its word shingles, each
summing up the smallest ones in four of 64 equal ranges; documents that share two of them
form a cluster.  Two documents with 80 hundredths of their shingles in common do in 99.7 % of cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrow_groups import runs
from starforge.llm.components import smallest_labels
from starforge.llm.shingles import mix, shingle_sets, text_slices
from starforge.llm.staging import Staging
from starforge.llm.vocabulary import encoding, ranks_path, ship_ranks

TASK_ROWS = 20_000
SHINGLE_WORDS = 5
BANDS, BAND_RANGES = 16, 4


def bit_numbers(values: np.ndarray) -> list[int]:
    """One bit for each value that occurs more than once; values that occur once can't conflict."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    places = np.cumsum(counts > 1) - 1
    return [1 << int(places[v]) if counts[v] > 1 else 0 for v in inverse]


def best_fit(lengths: list[int], sources: list[int], clusters: list[int],
             capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each item; lengths come in falling order, bitmaps as numbers."""
    # Open sequences by the room they have left, then by their sources.
    rooms: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(capacity + 1)]
    filled = 0  # bit r: some sequence has room r
    opened, places = 0, []
    for length, source, cluster in zip(lengths, sources, clusters):
        found = None
        rest = filled >> length
        room = length - 1
        while rest and found is None:
            step = (rest & -rest).bit_length()
            room, rest = room + step, rest >> step
            for held, sequences in rooms[room].items():
                if held & source:
                    continue
                at = next((k for k in range(len(sequences) - 1, -1, -1)
                           if not sequences[k][1] & cluster), None)
                if at is not None:
                    found = (held, *sequences.pop(at))
                    if not sequences:
                        del rooms[room][held]
                        if not rooms[room]:
                            filled &= ~(1 << room)
                    break
        if found is None:
            found, room, opened = (0, opened, 0), capacity, opened + 1
        held, sequence, inside = found
        places.append((sequence, capacity - room))
        left = room - length
        if left:
            rooms[left].setdefault(held | source, []).append((sequence, inside | cluster))
            filled |= 1 << left
    return places


def copy_hashes(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The hashes (texts x BANDS) by which near copies know each other; 0 where a text has no shingle."""
    ranges = BANDS * BAND_RANGES
    cells = np.repeat(np.arange(len(edges) - 1), np.diff(edges)) * ranges + (
        shingles >> np.uint64(64 - ranges.bit_length() + 1)).astype(np.int64)
    # Shingles come sorted, so the first in each range is its smallest.
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    smallest = np.zeros((len(edges) - 1) * ranges, np.uint64)
    smallest[cells[first]] = shingles[first]
    smallest = smallest.reshape(-1, BANDS, BAND_RANGES)
    hashes = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(smallest), axis=0)
    for k in range(BAND_RANGES):
        hashes = mix(hashes ^ smallest[..., k])
    return np.where(smallest.any(axis=2), hashes, np.uint64(0)).view(np.int64)


def near_clusters(hashes: np.ndarray) -> np.ndarray:
    """A number for each document, which near copies share, directly or through others.

    One hash in common can be chance; near copies have two, or all, as short texts may have one only.
    """
    row, band = np.nonzero(hashes)
    order = np.argsort(hashes[row, band], kind="stable")
    row, found = row[order], hashes[row, band][order]
    same = np.flatnonzero(found[1:] == found[:-1])
    one, other = row[same], row[same + 1]
    equal = hashes[one] == hashes[other]
    near = equal.all(axis=1) | ((equal & (hashes[one] != 0)).sum(axis=1) > 1)
    return smallest_labels(one[near], other[near], len(hashes))


def measure_documents(df: DataFrame, id_col: str, text_col: str, source_col: str,
                      vocabulary: str | None) -> DataFrame:
    """id, source (a 64-bit digest), tokens and copy hashes of each document."""
    ranks = ship_ranks(df.sparkSession, vocabulary or ranks_path())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            for start, stop, content, edges in text_slices(batch.column(2)):
                rows = batch.slice(start, stop - start)
                tokens = [len(encoder.encode_ordinary(text.as_py())) for text in rows.column(2)]
                hashes = copy_hashes(*shingle_sets(content, edges, SHINGLE_WORDS))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], pa.array(tokens, pa.int64()),
                     pa.FixedSizeListArray.from_arrays(pa.array(hashes.ravel()), BANDS).cast(pa.list_(pa.int64()))],
                    ["id", "source", "tokens", "copies"])

    return df.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(source_col)).alias("source"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        measure, "id long, source long, tokens long, copies array<long>")


def pack_documents(df: DataFrame, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", vocabulary: str | None = None,
                   task_rows: int = TASK_ROWS) -> DataFrame:
    """One row per piece: ``id_col``, piece, first_token, tokens, sequence, offset.

    A document longer than a sequence fills whole sequences first; its rest is packed.  Every
    token of every document lies in exactly one piece.  A NULL or empty text has no tokens and gives no row.
    A document without an id is packed like any other; so are repeated rows, each apart from the others.
    A text is tokenized in one piece, in one task.
    """
    staging = Staging(df.sparkSession, "packing")
    counted = staging.write(measure_documents(df, id_col, text_col, source_col, vocabulary), "counted")
    tasks = max(1, math.ceil(counted.count() / task_rows))
    dealt = (counted.where("tokens > 0")
             .withColumn("task", F.pmod(F.xxhash64("id", "copies"), F.lit(tasks)))
             .withColumn("rest", F.col("tokens") % capacity))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 1):
            ids = group.column(1)
            task, sources, tokens, rest = (group.column(k).to_numpy() for k in (0, 2, 3, 4))
            clusters = near_clusters(group.column(5).flatten().to_numpy().reshape(-1, BANDS))
            partial = np.flatnonzero(rest)
            places = np.array(best_fit(rest[partial].tolist(), bit_numbers(sources[partial]),
                                       bit_numbers(clusters[partial]), capacity)).reshape(-1, 2)
            opened = int(places[:, 0].max(initial=-1)) + 1
            full = tokens // capacity
            whole = np.repeat(np.arange(len(ids)), full)
            piece = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
            columns = {
                "piece": (piece, full[partial]),
                "first_token": (piece * capacity, full[partial] * capacity),
                "tokens": (np.full(len(whole), capacity), rest[partial]),
                "sequence": (opened + np.arange(len(whole)), places[:, 0]),
                "offset": (np.zeros(len(whole), np.int64), places[:, 1]),
            }
            columns = {name: np.concatenate(parts).astype(np.int64) for name, parts in columns.items()}
            columns["sequence"] = columns["sequence"] * tasks + task[0]
            yield pa.RecordBatch.from_pydict(
                {"id": ids.take(pa.array(np.concatenate([whole, partial]))), **columns})

    packed = (dealt.select("task", "id", "source", "tokens", "rest", "copies").repartition(tasks, "task")
              .sortWithinPartitions("task", F.desc("rest"), "id")
              .mapInArrow(pack, "id long, piece long, first_token long, tokens long, "
                                "sequence long, offset long"))
    return packed.withColumnRenamed("id", id_col)
