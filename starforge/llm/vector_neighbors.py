"""Find groups of near-equal embeddings by cross-polytope hashing.

A vector is turned by random rotations built from sign flips and the fast Hadamard
transform; its hash is the axis it then lies closest to.  Two such hashes name a
bucket, and several tables of buckets are used.  A vector lives in its nearest
bucket of each table and also visits the next nearest ones, so close vectors that
fall on two sides of a border still meet.  Every meeting is verified by the exact
cosine in double precision.

A pair can meet in several buckets.  Each bucket works out from the two vectors'
addresses where they meet first and counts the pair only there, so pairs are never
written out or compared afterwards: a bucket returns one row per vector with its
number of links and the smallest vector it hangs together with.  Equal vectors are
handled once, with their number as weight.  Large buckets are cut into blocks, and
each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrow_groups import runs
from starforge.llm.blocks import deal_block_pairs
from starforge.llm.components import smallest_labels, smallest_members
from starforge.llm.row_ids import given, number_missing_ids
from starforge.llm.staging import Staging

# With 64 dimensions these find 99.9 % of the links right at a cosine of 0.9, in 16384 buckets a table.
HASHES = 2
TABLES = 8
VISITS = 3
BLOCK_ROWS = 4096
# Vectors compared with a block at a time, which bounds the pairs in memory.
SLAB_ROWS = 64


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    rows, width = vectors.shape
    step = 1
    while step < width:
        pairs = vectors.reshape(rows, width // (2 * step), 2, step)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                           axis=2).reshape(rows, width)
        step *= 2
    return vectors / vectors.dtype.type(np.sqrt(width))


def addresses(vectors: np.ndarray, hashes: int, tables: int, visits: int, seed: int) -> np.ndarray:
    """Buckets of each vector: rows x tables x (1 + visits), the nearest bucket first.

    An axis hash is the place and the sign of the largest coordinate.  The next nearest
    buckets exchange axes for the next best ones, by the least loss in length.  Buckets are
    32-bit numbers; with three hashes, vectors of over 512 dimensions have more buckets, so some share a number.
    """
    rows, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((rows, size), np.float32)
    padded[:, :width] = vectors
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (tables, hashes, 3, size))
    ranked = min(size, visits + 1)
    found = np.empty((rows, tables, 1 + visits), np.int32)
    for table in range(tables):
        buckets, loss = np.zeros((rows, 1), np.int64), np.zeros((rows, 1), np.float32)
        for flips in signs[table]:
            turned = padded
            for flip in flips:
                turned = hadamard(turned * flip)
            length = np.abs(turned)
            best = np.argpartition(-length, ranked - 1, axis=1)[:, :ranked]
            reach = np.take_along_axis(length, best, axis=1)
            axes = 2 * best + (np.take_along_axis(turned, best, axis=1) < 0)
            buckets = (buckets[:, :, None] * (2 * size) + axes[:, None, :]).reshape(rows, -1)
            loss = (loss[:, :, None] + (reach.max(axis=1, keepdims=True) - reach)[:, None, :]).reshape(rows, -1)
            order = np.argsort(loss, axis=1, kind="stable")[:, :1 + visits]
            buckets, loss = (np.take_along_axis(each, order, axis=1) for each in (buckets, loss))
        # Very short vectors have fewer buckets than visits; the last one then comes again.
        found[:, table] = buckets[:, np.minimum(np.arange(1 + visits), buckets.shape[1] - 1)]
    return found


def meeting(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table and bucket where the vectors of each pair meet first (rows x tables x places each).

    They meet where one visits the home of the other.  If both do, the home of the
    first counts.
    """
    at_one = (other == one[:, :, :1]).any(axis=2)
    at_other = (one == other[:, :, :1]).any(axis=2)
    table = (at_one | at_other).argmax(axis=1)
    pair = np.arange(len(one))
    home = np.where(at_one[pair, table], one[pair, table, 0], other[pair, table, 0])
    return table, home


def unit_rows(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    matrix = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def near_groups(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                threshold: float = 0.9, hashes: int = HASHES, tables: int = TABLES, visits: int = VISITS,
                block_rows: int = BLOCK_ROWS, seed: int = 7) -> DataFrame:
    """One row per vector: ``id_col``, n_links, component_id, kept.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``threshold``; ``component_id`` is the smallest id reachable by links.
    Vectors that are NULL, all zero, or hold NULL or non-finite components link with
    nothing, as do vectors of different lengths.  Ids must be unique integers or NULL; a vector
    without an id has the ``component_id`` NULL if no vector of its group has an id.
    """
    spark = df.sparkSession
    staging = Staging(spark, "near-groups")
    # Single-precision vectors travel as they are; cosines are taken in double precision.
    kind = df.select(vector_col).schema[0].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    vectors, last = number_missing_ids(df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector")), "id", staging)
    usable = (F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) != float("inf"))))
    distinct = staging.write(
        vectors.where(usable).groupBy("vector").agg(F.min("id").alias("id"),
                                                    F.count("*").alias("copies")), "distinct")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for width in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == width)))
                found = addresses(unit_rows(rows.column(0)), hashes, tables, visits, seed)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found[0].size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(1), rows.column(2), rows.column(0), flat.cast(pa.list_(pa.int32()))],
                    ["id", "copies", "vector", "places"])

    placed = staging.write(distinct.select("vector", "id", "copies").mapInArrow(
        place, f"id long, copies long, vector {kind}, places array<int>"), "placed")

    slots = F.posexplode("places").alias("slot", "bucket")
    visiting = placed.select("id", "copies", "vector", "places", F.size("vector").alias("width"), slots)
    visiting = visiting.withColumn("table", F.floor(F.col("slot") / (1 + visits)).cast("long"))
    keys = ["width", "table", "bucket"]
    blocked = deal_block_pairs(visiting, visiting.groupBy(*keys).count(), keys, "id", block_rows)
    dealt = blocked.select(
        *[F.col(k).cast("long") for k in keys], "low", "high", "block",
        (F.col("slot") % (1 + visits) == 0).alias("home"), "id", "copies", "vector", "places")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 5, at_least=2):
            if group.num_rows <= SLAB_ROWS:
                # Most small buckets hold no two near vectors, which is quick to see.
                unit = unit_rows(group.column(9))
                near = unit @ unit.T >= threshold
                np.fill_diagonal(near, False)
                if not near.any():
                    continue
            # Sorted by id; a vector that comes to a bucket twice counts once, as at home if it is.
            ids, home = (group.column(k).to_numpy(zero_copy_only=False) for k in (7, 6))
            order = np.lexsort((~home, ids))
            group = group.take(pa.array(order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]))
            _, table, bucket, low, high, block, home, ids, copies = (
                group.column(k).to_numpy(zero_copy_only=False) for k in range(9))
            unit = unit_rows(group.column(9))
            places = group.column(10).flatten().to_numpy().reshape(len(ids), tables, 1 + visits)
            rows, columns = np.flatnonzero(block == low[0]), np.flatnonzero(block == high[0])
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for start in range(0, len(rows), SLAB_ROWS):
                some = rows[start:start + SLAB_ROWS]
                near = (unit[some] @ unit[columns].T) >= threshold
                near &= home[some][:, None] | home[columns]
                if low[0] == high[0]:
                    near &= some[:, None] < columns
                a, b = np.nonzero(near)
                a, b = some[a], columns[b]
                a, b = np.minimum(a, b), np.maximum(a, b)
                first_table, first_bucket = meeting(places[a], places[b])
                here = (first_table == table[0]) & (first_bucket == bucket[0])
                if here.any():
                    a, b = a[here], b[here]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    root = smallest_labels(a, b, len(root), root)
            linked = np.flatnonzero(links)
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])],
                    ["id", "links", "root"])

    order = [*keys, "low", "high"]
    found = staging.write(
        dealt.repartition(*order).sortWithinPartitions(*order)
        .mapInArrow(link, "id long, links long, root long"), "found")
    groups = smallest_members(found.select(F.col("id").alias("a"), F.col("root").alias("b")), staging)
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    merged = (distinct.join(linked, "id", "left").join(groups, "id", "left")
              .select("vector", F.coalesce("component_id", "id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    result = (vectors.join(merged, "vector", "left")
              .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    return result.select(given(F.col("id"), last).alias(id_col), "n_links",
                         given(F.col("component_id"), last).alias("component_id"),
                         (F.col("id") == F.col("component_id")).alias("kept"))
