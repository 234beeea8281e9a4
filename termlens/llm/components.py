"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.session import shared_dir


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` local nodes, the smallest node that the links a-b connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); component is its smallest node.

    Edges are turned into stars around ever smaller centres, in a number of
    rounds that grows with the logarithm of the longest path. A round moves only
    edges, and its result is checkpointed in the shared folder, so a lost
    executor costs one round. Self links and repeated edges are allowed.
    """
    shared_dir(edges.sparkSession)
    stars = _toward_smaller(edges).checkpoint()
    seen = None
    while True:
        # every neighbour above the node goes to the node's smallest neighbour
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        stars = _toward_smaller(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                .union(least.select("a", "m")))
        # and every node's centres are linked with the smallest of them
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        stars = _toward_smaller(stars.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                .union(least.select("a", "m"))).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _toward_smaller(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
