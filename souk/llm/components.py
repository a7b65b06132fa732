"""Connected components of a graph held as an edge table.

Random contraction: in every round each node joins the neighbour (or itself)
that ranks first in an order drawn anew for the round, then edges are
rewritten between the chosen nodes. The expected number of nodes shrinks by a
constant factor per round, also for long chains, and a node of any degree is a
partial aggregate rather than one task's list.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Forest:
    """Connected sets among the rows one task holds, so that it reports one link a row instead of all pairs."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self._parent[rows]
        while (up := self._parent[found]).tolist() != found.tolist():
            found = up
        self._parent[rows] = found
        return found

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Connect ``left[i]`` with ``right[i]`` for every i."""
        while len(left):
            a, b = self.roots(left), self.roots(right)
            apart = a != b
            left, right = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            self._parent[right] = left

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows that aren't a root, and their roots."""
        rows = np.arange(len(self._parent))
        roots = self.roots(rows)
        return rows[rows != roots], roots[rows != roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter. Returns ``node`` and ``component``, the smallest node id of its
    component. An empty edge table gives an empty result.
    """
    live = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    live = live.checkpoint()
    labels = None
    turn = 0
    while not live.isEmpty():
        def ranked(col: str, seed: int = turn):
            return F.struct(F.xxhash64(F.lit(seed), F.col(col)).alias("h"), F.col(col).alias("id"))

        both = live.select("a", "b").union(live.select("b", "a"))
        chosen = both.groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("best")).select(
            "node", F.least("best", ranked("node"))["id"].alias("to")).checkpoint()
        live = (
            live.join(chosen.toDF("a", "to_a"), "a").join(chosen.toDF("b", "to_b"), "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct().checkpoint()
        )
        if labels is None:
            labels = chosen
        else:
            labels = labels.join(chosen.toDF("to", "next"), "to", "left").select(
                "node", F.coalesce("next", "to").alias("to")).checkpoint()
        turn += 1
    if labels is None:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(smallest, "to").select("node", "component")
