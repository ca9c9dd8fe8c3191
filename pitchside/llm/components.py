"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.storage import written


def connected(links: DataFrame) -> DataFrame:
    """links: a, b (long; not null). Returns node and root, the least node that it is connected with, for all nodes with links.

    Each round takes every node's neighbours to the least of them, first the greater ones, then the smaller
    ones; the number of rounds grows with the logarithm of the longest path."""
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = written(edges, "links")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a")
        edges = written(moved.select("a", "least").union(moved.where("b <> least").select("b", "least")).distinct().toDF("a", "b"), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
