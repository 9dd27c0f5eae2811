"""Connected components of a large graph, by repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` (a, b).

    ``component`` is the smallest node that can be reached. Each round links
    the larger neighbours of every node, then the smaller ones, to its smallest
    neighbour (the large-star and small-star steps), until all that is left are
    stars around component minima. Rounds grow with the logarithm of the
    longest chain; node lists are never gathered. Self-links count as nodes.

    A node may have very many links. The minima are written before they are
    joined, so Spark knows their size: it broadcasts few and splits the links of
    such a node over several tasks otherwise.
    """
    edges = written(edges, "edges")
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links, before = written(edges.where("a <> b").select(*ends).distinct(), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least-neighbours")
        large = written(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")), "large-stars")
        lowest = written(large.groupBy("a").agg(F.min("b").alias("m")), "lowest-links")
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(small.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return leaves.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
