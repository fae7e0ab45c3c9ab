"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from streamtables.llm.common import checkpointed


class Groups:
    """Groups of the rows 0 to n - 1 of one task, joined by links; ``first`` is each row's smallest group mate."""

    def __init__(self, n: int) -> None:
        self.first = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Unite the groups of ``a[k]`` and ``b[k]`` for every k."""
        first = self.first
        ends = np.stack([first[a], first[b]], axis=1)
        ends = np.unique(ends[ends[:, 0] != ends[:, 1]], axis=0)
        for x, y in ends.tolist():
            while first[x] != x:
                x = first[x]
            while first[y] != y:
                y = first[y]
            first[max(x, y)] = min(x, y)
        while len(ends) and (first[first] != first).any():
            first = first[first]
        self.first = first


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    Returns ``node`` and ``component``. Works by alternating two steps until
    nothing changes: every node's larger neighbours are linked to its smallest
    neighbour, then its smaller ones are. The number of rounds grows with the
    logarithm of a component's size. Each step is a grouped minimum, combined
    before the shuffle, and a join, so that a node with very many links is
    split over tasks. Null ends and links of a node to itself are ignored.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct())
    edges = checkpointed(edges)
    state = _summary(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u > v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(least, "u")
        edges = checkpointed(
            joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .where("u > v").distinct())
        before, state = state, _summary(edges)
        if state == before:
            break
    return (edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
            .union(edges.select("v", F.col("v")).distinct()))


def _summary(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
