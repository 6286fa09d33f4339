"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.storage import materialise


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, with the least node among ``u`` and its neighbours."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return both.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``u``, ``v``) that is not itself the least of its component.

    Alternates two star operations: each node hands its larger neighbours, then
    its smaller ones, to the least node it knows.  The number of edges never
    grows, and a few rounds turn every component into one star.

    Each operation reads its edges several times, so they are written first: what
    leads to them is computed once, and the plans that Spark's driver keeps stay small.
    """
    edges = materialise(edges.where("u != v").select("u", "v"), "edges")
    while True:
        large = materialise(_least_neighbour(edges).where("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v")).distinct(), "large-stars")
        # Every edge now leads from a node to a smaller one.
        small = large.join(large.groupBy("u").agg(F.min("v").alias("least")), "u")
        stars = small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
                                               F.struct("u", F.col("least").alias("v")))).alias("e")).select("e.*")
        edges = materialise(stars.where("u != v").distinct(), "components")
        # Done once no root hangs on another node and no node on two roots.
        hung = edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").select("u")
        split = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("u")
        if hung.unionByName(split).isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
