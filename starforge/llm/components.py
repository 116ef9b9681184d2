"""Connected components of a graph given as links, computed by joins and grouped minima.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014) turn every component into a star around its
smallest member in a few rounds.  No step needs the neighbours of a node together:
each only takes their minimum, which combines before the shuffle, and joins it back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.staging import Staging


def _with_least(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``least``, the smallest of a and all its b."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links come as a > b."""
    found = _with_least(links)
    return (found.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def smallest_members(links: DataFrame, staging: Staging, name: str = "links") -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b) that isn't its component's smallest.

    Links may come in any direction, repeatedly and from an id to itself.
    """
    def summary(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    oriented = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    table = staging.write(oriented.where("a <> b").distinct(), f"{name}-0")
    state, turn = summary(table), 0
    while state[0]:
        turn += 1
        table = staging.write(small_star(large_star(table)), f"{name}-{turn}")
        staging.drop(f"{name}-{turn - 1}")
        before, state = state, summary(table)
        if state == before:
            break
    return table.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def smallest_labels(left: np.ndarray, right: np.ndarray, count: int, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest node of each of ``count`` nodes' components, for graphs that fit a task.

    Links (left, right) are added to the components named by ``root``, by default of one node each.
    """
    nodes = np.arange(count)
    root = nodes if root is None else root
    left, right = np.concatenate([left, nodes]), np.concatenate([right, root])
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = np.minimum(new, new[new])
        new = new[new]
        if (new == root).all():
            return root
        root = new
