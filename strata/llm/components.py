"""Connected components: inside one task with numpy, across the cluster with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def union(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the sets of nodes ``i[k]`` and ``j[k]`` in ``root``, where each node points at its set's smallest index."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        root[np.maximum(a, b)] = np.minimum(a, b)
        while not np.array_equal(up := root[root], root):
            root[:] = up


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (two long columns, a and b) with the smallest node they reach.

    Returns (node, component). Alternates large-star and small-star steps,
    which need a number of rounds that grows with the logarithm of the graph.
    Each step takes one minimum per node, combined before the shuffle, and an
    equi-join whose oversized keys adaptive execution can split. Nodes without
    an edge to another node are not returned.
    """
    links = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        down = stored(down, "links")
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(lowest).where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
