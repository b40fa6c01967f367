"""Connected components: of links within a task, and of a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import checkpointed


def local_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """For items 0..n-1 linked by (a[i], b[i]): the smallest item of each one's component.

    `roots` carries the result of earlier links over the same items.
    """
    roots = np.arange(n) if roots is None else roots
    while True:
        low = np.minimum(roots[a], roots[b])
        apart = roots[a] != roots[b]
        if not apart.any():
            return roots
        a, b, low = a[apart], b[apart], low[apart]
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of links (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node that it knows.  The number of rounds grows with the logarithm
    of the number of nodes.  Each round is checkpointed, so a lost executor costs one round at most.
    Nodes without links are absent.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        links = checkpointed(links)
