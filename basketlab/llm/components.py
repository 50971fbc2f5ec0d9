"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import materialize, remove_materialized


def spanning_forest(links: np.ndarray) -> np.ndarray:
    """Pairs ``(node, smallest node of its component)`` for an array of pairs, without the smallest itself."""
    nodes, ends = np.unique(links, return_inverse=True)
    ends = ends.reshape(-1, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[ends[:, 0]], root[ends[:, 1]])
        following = root.copy()
        # Hook the roots of both ends below the smaller one, then shorten the paths.
        np.minimum.at(following, root[ends[:, 0]], low)
        np.minimum.at(following, root[ends[:, 1]], low)
        while (following[following] != following).any():
            following = following[following]
        if (following == root).all():
            break
        root = following
    inner = root != np.arange(len(nodes))
    return np.stack([nodes[inner], nodes[root[inner]]], 1)


def connected(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a, b``): ``node, part``.

    ``part`` is the smallest node of the component.  Stars are rebuilt around
    the smallest neighbour until nothing changes (Kiveris et al., "Connected
    components in MapReduce and beyond"); each pass is written, and no node's
    neighbours are gathered in a list.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """Link the larger (or smaller) neighbours of each node to the smallest one."""
        both = edges.select(F.col("a").alias("n"), F.col("b").alias("m"))
        if larger:
            both = both.union(edges.select("b", "a"))
        least = both.groupBy("n").agg(F.least("n", F.min("m")).alias("low"))
        joined = both.join(least, "n")
        if larger:
            return joined.where("m > n").select(F.col("m").alias("a"), F.col("low").alias("b"))
        return joined.select(F.col("m").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("n").alias("a"), F.col("low").alias("b"))
        )

    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    marks = F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = tuple(edges.agg(*marks).first())
    while before[0]:
        wide = star(edges, larger=True).where("a <> b").distinct()
        following = materialize(star(wide, larger=False).where("a <> b").distinct(), "links")
        after = tuple(following.agg(*marks).first())
        remove_materialized(edges)
        edges = following
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("part")).union(
        edges.select("b", "b").distinct()
    )
