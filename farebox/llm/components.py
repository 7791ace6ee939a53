"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]`` for all i; ``root[x]`` is the smallest member of x's set."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, above := root[root]):
            root = above


def _to_smallest(links: DataFrame, around: DataFrame) -> DataFrame:
    """Link each node's neighbours in ``around`` (node, other) to the smallest node among them and itself."""
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select(F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    return links.join(smallest, F.col("node") == F.col("centre"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (two columns of numbers, in any direction).

    ``component`` is the smallest node reachable.  Links are turned into stars
    around ever smaller centres until nothing changes: first every node hands its
    larger neighbours to its smallest one, then its smaller ones.  The number of
    links never grows, and each step is checkpointed.  No links give no rows.
    """
    one, other = links.columns
    links = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("other"))
    links = links.where("node != other").distinct().checkpoint()
    seen = None
    while True:
        both = links.union(links.select("other", "node"))
        larger = _to_smallest(both, both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = larger.where("node != other").distinct().checkpoint()
        smaller = _to_smallest(larger, larger)
        moved = smaller.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        own = smaller.select("node", F.col("least").alias("other"))
        links = moved.union(own).distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == seen:
            return links.select("node", F.col("other").alias("component")).union(links.select("other", "other").distinct())
        seen = now
