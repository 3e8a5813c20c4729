"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import written


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For n nodes with links a[i]-b[i], the smallest node of each one's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for each node of links (a, b).

    Alternates two steps until nothing changes: tie each node's larger neighbours, then its
    smaller ones, to the smallest node near it. Both keep the number of links, every round
    is a written table, and a node with very many links is only ever aggregated or joined.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, mark = written(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(nearest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = written(small.unionByName(nearest.withColumnRenamed("low", "b")).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
