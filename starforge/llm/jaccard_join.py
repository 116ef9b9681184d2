"""Group documents whose sets of word shingles are similar, exactly, as a metric-space join.

One minus the Jaccard similarity is a metric.  Almost all documents are at distance
1 from each other, where pivots can't tell them apart, so regions are drawn around
pivots only among documents that can be close at all:

1. Two sets as similar as the threshold share a shingle among the rarest few of
   each (their prefix), whatever order defines rarity, and k more if the prefixes are
   k longer.  Documents that share too few with any others are done.  Those that share a
   prefix shingle form a region around one of them, the pivot, and a document on
   the border of several regions is copied into each.
2. Within a region, further pivots are chosen until every document is within the
   threshold's distance of one, and belongs to the nearest.  By the triangle inequality,
   a document linked to a member of another pivot's region lies within twice
   that distance of the pivot, and its distance to the pivot differs from the
   member's by the threshold's distance at most.  Only documents in this window are compared.
3. Links found between groups become components.

Documents with equal sets are handled once.  Sets are compared by 64-bit hashes of
their shingles, and told apart by 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.arrow_groups import runs
from starforge.llm.blocks import deal_block_pairs
from starforge.llm.components import smallest_members
from starforge.llm.membership import likely_members
from starforge.llm.row_ids import given, number_missing_ids
from starforge.llm.shingles import factors, mix, segment_sums, shingle_sets, text_slices
from starforge.llm.staging import Staging

SKETCH_BITS = 18
# How far prefixes are looked at beyond the first shingle that similar sets must share.
EXTRA_PERCENT = 5
BLOCK_ROWS = 2048


def digests(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set."""
    return mix(segment_sums(mix(shingles ^ factors(1)[0]), edges)
               + np.diff(edges).astype(np.uint64)).view(np.int64)


def prefixes(shingles: np.ndarray, edges: np.ndarray, frequency: np.ndarray,
             percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest shingles of each set: positions among all shingles, owners, and ranks in the set.

    Each set gives its prefix and EXTRA_PERCENT of its size more.
    """
    shift = np.uint64(64 - SKETCH_BITS)
    rarity = (frequency[shingles >> shift] << np.uint64(32)) | (shingles & np.uint64(0xFFFFFFFF))
    chosen = [np.empty(0, np.int64)]
    sizes = np.diff(edges)
    lengths = np.where(sizes > 0, np.minimum(sizes, prefix_length(sizes, percent)
                                             + EXTRA_PERCENT * sizes // 100), 0)
    for start, stop, length in zip(edges[:-1].tolist(), edges[1:].tolist(), lengths.tolist()):
        chosen.append(start + np.argsort(rarity[start:stop], kind="stable")[:length])
    owners = np.repeat(np.arange(len(sizes)), lengths)
    ranks = np.arange(len(owners)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.concatenate(chosen), owners, ranks


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set can lack in a similar one, and one more."""
    return sizes - (percent * sizes + 99) // 100 + 1


class Region:
    """The documents of one region: their sets, and the groups that they form."""

    def __init__(self, shingles: np.ndarray, edges: np.ndarray, percent: int) -> None:
        _, self.items = np.unique(shingles, return_inverse=True)
        self.edges, self.sizes, self.percent = edges, np.diff(edges), percent
        self.known = int(self.items.max(initial=-1)) + 1
        self.group = np.arange(len(self.sizes))

    def overlap(self, one: int, others: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the intersection and the union of one document with others (all by default)."""
        marked = np.zeros(self.known, np.int64)
        marked[self.items[self.edges[one]:self.edges[one + 1]]] = 1
        if others is None:
            common, sizes = segment_sums(marked[self.items], self.edges), self.sizes
        else:
            sizes = self.sizes[others]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(self.edges[others] - ends + sizes, sizes)
            common = segment_sums(marked[self.items[at]], np.concatenate([[0], ends]))
        return common, sizes + self.sizes[one] - common

    def join(self, one: int, other: int) -> None:
        low, high = sorted((self.group[one], self.group[other]))
        self.group[self.group == high] = low

    def link(self) -> np.ndarray:
        """Each document's group, named by its first document."""
        radius = 1 - self.percent / 100
        count = len(self.sizes)
        nearest, home = np.full(count, 2.0), np.full(count, -1)
        pivots, distances = [], []
        for one in range(count):
            if nearest[one] <= radius:
                continue
            common, union = self.overlap(one)
            distance = np.where(100 * common >= self.percent * union,
                                np.minimum(1 - common / union, radius), 1 - common / union)
            closer = distance < nearest
            nearest[closer], home[closer] = distance[closer], one
            pivots.append(one)
            distances.append(distance.astype(np.float32))
            for member in np.flatnonzero(distance <= radius):
                if self.group[member] != self.group[one]:
                    self.join(one, member)
        margin = 1e-5  # distances to pivots are kept in single precision
        for pivot, distance in zip(pivots, distances):
            members = np.flatnonzero(home == pivot)
            border = np.flatnonzero((distance <= 2 * radius + margin) & (home != pivot))
            for one in border:
                if self.group[one] == self.group[pivot]:
                    continue
                window = members[np.abs(distance[members] - distance[one]) <= radius + margin]
                if len(window):
                    common, union = self.overlap(one, window)
                    if (100 * common >= self.percent * union).any():
                        self.join(one, pivot)
        return self.group


def similar_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id.

    Two documents link when the intersection of their sets of distinct ``words``-word shingles
    (ASCII letters in lower case) has at least ``percent`` hundredths of the size of the
    union.  ``component_id`` is the smallest id reachable by links.  A text of fewer words is
    one shingle; a document without words, or with a NULL text, links with nothing.
    Ids must be unique integers or NULL.  A document without an id links like any other; its
    ``component_id`` is NULL if no document of its group has an id.
    """
    spark = df.sparkSession
    staging = Staging(spark, "similar-documents")
    texts, last = number_missing_ids(
        df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id", staging)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and at the end one with the task's shingle counts."""
        names = ["id", "n_shingles", "digest", "counts"]
        counts = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in batches:
            for start, stop, content, edges in text_slices(batch.column(1)):
                shingles, ends = shingle_sets(content, edges, words)
                counts += np.bincount((shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                      minlength=len(counts)).astype(np.int32)
                sizes = np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(sizes),
                     pa.array(digests(shingles, ends), mask=sizes == 0),
                     pa.nulls(stop - start, pa.list_(pa.int32()))], names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
             pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), pa.array(counts))], names)

    signed = staging.write(texts.mapInArrow(
        sign, "id long, n_shingles long, digest long, counts array<int>"), "signed")
    counted = (signed.where(F.col("counts").isNotNull()).select(F.posexplode("counts"))
               .groupBy("pos").agg(F.sum("col").alias("count")).toPandas())  # 2^18 rows at any size
    frequency = np.zeros(1 << SKETCH_BITS, np.uint64)
    frequency[counted["pos"].to_numpy()] = np.minimum(counted["count"].to_numpy(), (1 << 32) - 1)
    shipped = spark.sparkContext.broadcast(frequency)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, content, edges in text_slices(batch.column(0)):
                shingles, ends = shingle_sets(content, edges, words)
                chosen, owners, ranks = prefixes(shingles, ends, shipped.value, percent)
                sizes = np.diff(ends)[owners]
                # A similar set may be smaller, and so may be the number of shingles shared with it.
                least = EXTRA_PERCENT * percent * sizes // 10_000 + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[chosen].view(np.int64)), pa.array(digests(shingles, ends)[owners]),
                     pa.array(np.where(ranks < prefix_length(sizes, percent), least, -least)
                              .astype(np.int32))], ["shingle", "digest", "least"])

    posted = staging.write(texts.select("text").mapInArrow(
        post, "shingle long, digest long, least int"), "posted")
    shared = staging.write(
        posted.groupBy("shingle").agg(F.min("digest").alias("region"), F.max("digest").alias("last"))
        .where("region <> last").select("shingle", "region"), "shared")
    hits = staging.write(likely_members(posted, "shingle", shared).join(shared, "shingle").distinct(),
                         "hits")
    staging.drop("posted")
    close = (hits.groupBy("digest").agg(F.count("*").alias("hits"), F.max(F.abs("least")).alias("least"))
             .where("hits >= least").select("digest"))
    regions = hits.where("least > 0").join(close, "digest").select("region", "digest").distinct()

    documents = signed.where(F.col("digest").isNotNull())
    first = documents.groupBy("digest").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"))
    # The nearest in size stand next to a document; if they differ too much, so do all others.
    by_size = Window.partitionBy("region").orderBy("size", "id")
    in_reach = ((100 * F.lag("size").over(by_size) >= percent * F.col("size"))
                | (100 * F.col("size") >= percent * F.lead("size").over(by_size)))
    wanted = staging.write(regions.join(first, "digest").withColumn("in_reach", in_reach)
                           .where("in_reach").select("region", "id"), "wanted")
    held = deal_block_pairs(wanted, wanted.groupBy("region").count(), ["region"], "id", block_rows)
    order = ["region", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 3):
            ids, parts, ends = group.column(3), [], [np.zeros(1, np.int64)]
            for _, _, content, edges in text_slices(group.column(4)):
                shingles, stops = shingle_sets(content, edges, words)
                parts.append(shingles)
                ends.append(stops[1:] + ends[-1][-1])
            groups = Region(np.concatenate(parts), np.concatenate(ends), percent).link()
            joined = np.flatnonzero(groups != np.arange(len(groups)))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(joined)), ids.take(pa.array(groups[joined]))], ["a", "b"])

    links = (likely_members(texts, "id", wanted).join(held.select(*order, "id"), "id").select(*order, "id", "text")
             .repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long"))
    groups = smallest_members(links, staging)
    named = (first.join(groups, "id", "left")
             .select("digest", F.coalesce("component_id", "id").alias("component_id")))
    return (signed.where(F.col("counts").isNull()).join(named, "digest", "left")
            .select(given(F.col("id"), last).alias(id_col), "n_shingles",
                    given(F.coalesce("component_id", "id"), last).alias("component_id")))
