"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns (node, root) with the smallest node of each component, from long edges (a, b).

    Nodes that are their own root, or that no edge names, have no row. Each
    round replaces the edges by stars around smaller nodes and is written to
    the shared checkpoint folder; the number of rounds grows with the
    logarithm of the longest chain. Edges from a node to itself and null ends
    are ignored.
    """
    stars = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        digest = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if digest == before or digest[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = digest
        stars = stored(_small_star(_large_star(stars)), "edges")
