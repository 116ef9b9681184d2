"""A Merkle tree over the rows of a dataset, and a proof of membership for every row.

Every group of rows has a tree of its own, and the groups' roots form one more.  In a tree,
every three neighbouring nodes are hashed into one, until one is left.

The tree is stored as records under the digest that they explain.  A record holds the nodes of
five levels below its digest, so a tree of 14 million rows is three records deep.  Proofs are
found by descending from the root: a record is looked up by its digest, the digits of a row's
rank choose the way, and the nodes beside the way are collected.  Rows share the way to their
record, so only records travel, not rows.  In the end the way is reversed: a proof runs from the row
up to the root, and hashing a row's digest with it must give the root.

Digests are SHA-256 in lower-case hexadecimal, hashed as text.  NULL groups, ids and values are
allowed; repeated rows each have a place and a proof.  An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.staging import Staging
from starforge.operators.joins import bounded_broadcast
from starforge.operators.keys import assign_dense_keys

RUN = 3
RECORD_LEVELS = 5
RECORD_NODES = RUN ** RECORD_LEVELS

STEPS = "array<struct<before:string,after:string>>"


def digest_of(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; '-' for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def proof_text(proof: Column) -> Column:
    """The digests of a proof in one text, level by level."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _parents(nodes: Column) -> Column:
    """One level up: the digest of every run of nodes."""
    runs = F.sequence(F.lit(1), F.size(nodes), F.lit(RUN))
    return F.transform(runs, lambda start: F.sha2(F.array_join(F.slice(nodes, start, RUN), ""), 256))


def _records(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, at, size, digest, row) of one level as records of five levels.

    ``size`` is the number of nodes that the tree has on that level.  A record comes with its own
    place and the size of its level; ``levels`` starts with its lowest nodes.
    """
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("at") / RECORD_NODES).alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("members"))
    # A level is hashed as long as the tree has several nodes on it.
    turns = F.filter(F.array(*[F.lit(RUN ** k) for k in range(RECORD_LEVELS)]), lambda n: n < F.col("size"))
    levels = F.aggregate(turns, F.array(F.col("members.digest")), lambda below, _: F.concat(
        below, F.array(_parents(F.element_at(below, -1)))))
    return (grouped.withColumn("levels", levels).select(
        "tree", F.col("record").alias("at"), F.ceil(F.col("size") / RECORD_NODES).alias("size"),
        F.element_at(F.element_at("levels", -1), 1).alias("digest"), "levels",
        F.col("members.row").alias("rows")))


def _grow(nodes: DataFrame, staging: Staging, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The records of all trees, from the lowest up, and the root (tree, digest) of each."""
    found = [staging.write(_records(nodes), f"{name}-0")]
    while found[-1].where("size > 1").limit(1).count():
        upper = found[-1].where("size > 1").select("tree", "at", "size", "digest", F.lit(None).alias("row"))
        found.append(staging.write(_records(upper).drop("rows"), f"{name}-{len(found)}"))
    roots = [records.where("size = 1").select("tree", "digest") for records in found]
    return found, reduce(DataFrame.unionByName, roots)


def _ways() -> Column:
    """For every lowest node of a record, the nodes beside the way down to it, level by level."""
    def way(place: Column) -> Column:
        def step(nodes: Column, width: Column) -> Column:
            at = F.floor(place / width).cast("int")
            first = at - at % RUN
            return F.struct(F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
                            F.array_join(F.slice(nodes, at + 2, RUN - 1 - at + first), "").alias("after"))

        widths = F.array(*[F.lit(RUN ** k) for k in range(RECORD_LEVELS)])
        # The top level is the digest itself, which has no neighbours.
        hashed = F.slice("levels", 1, F.size("levels") - 1)
        return F.reverse(F.transform(hashed, lambda nodes, k: step(nodes, F.get(widths, k))))

    return F.transform(F.element_at("levels", 1), lambda digest, place: F.struct(
        place.cast("long").alias("place"), digest.alias("digest"), way(place).alias("way")))


def _descend(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Requests (tree, at, digest, way, ...) one record further down; those without a record stay."""
    known = records.dropDuplicates(["digest"]).select("digest", _ways().alias("below"))
    stay = F.array(F.struct(F.lit(0).cast("long").alias("place"), F.col("digest"),
                            F.array().cast(STEPS).alias("way")))
    chosen = (requests.join(known, "digest", "left")
              .withColumn("chosen", F.explode(F.coalesce("below", stay))))
    return chosen.select(*[F.col(c) for c in requests.columns if c not in ("at", "digest", "way")],
                         (F.col("at") * F.when(F.col("below").isNull(), 1).otherwise(RECORD_NODES)
                          + F.col("chosen.place")).alias("at"),
                         F.col("chosen.digest").alias("digest"),
                         F.concat("way", "chosen.way").alias("way"))


def prove_rows(df: DataFrame, digest_col: str, group_col: str, id_col: str) -> DataFrame:
    """``df`` with ``subroot`` (its group's root), ``root`` and ``proof`` of every row.

    Rows are ordered by ``id_col`` and groups by name, NULL first.  Rows that share an id are
    ordered by their digest.  ``proof`` is an array of (before, after), the digests on either side,
    from the row up to the root.  Columns called subroot, root or proof are replaced.
    """
    spark = df.sparkSession
    staging = Staging(spark, "manifest")
    rows = staging.write(df.select(
        F.col(f"`{group_col}`").alias("group"), F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{digest_col}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")),
        "rows")
    numbered = assign_dense_keys(rows, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(),
                                        F.col("digest")], "number", offset=-1)
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    groups = staging.write(assign_dense_keys(groups, [F.col("first")], "tree", offset=-1), "groups")
    named, _ = bounded_broadcast(groups.withColumnRenamed("group", "name"))
    leaves = numbered.join(named, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("number") - F.col("first")).alias("at"), "size", "digest", "row")

    lower, subroots = _grow(leaves, staging, "groups-tree")
    upper, root = _grow(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(groups.count()).alias("size"), "digest",
        F.lit(None).alias("row")), staging, "root-tree")

    requests = root.select("tree", F.lit(0).cast("long").alias("at"), "digest", F.array().cast(STEPS).alias("way"),
                           F.col("digest").alias("root"))
    for records in reversed(upper):
        requests = _descend(requests, records)
    requests = requests.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "digest", "way", "root",
                               F.col("digest").alias("subroot"))
    for records in reversed(lower[1:]):
        requests = _descend(requests, records)
    # The rows of a record stand in it by rank.
    found = (lower[0].select("tree", "at", F.arrays_zip("rows", _ways().alias("below")).alias("members"))
             .join(requests.select("tree", "at", "way", "root", "subroot"), ["tree", "at"])
             .select("way", "root", "subroot", F.explode("members").alias("member")))
    kept = [F.col("member.rows")[c].alias(c) for c in df.columns if c not in ("subroot", "root", "proof")]
    return found.select(*kept, "subroot", "root",
                        F.reverse(F.concat("way", F.col("member.below.way"))).alias("proof"))
