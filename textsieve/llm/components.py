"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for each node of ``links`` (columns ``a``, ``b``).

    Returns ``node`` and ``component``. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node around it, until
    each component is a star around its smallest node; rounds grow with the
    logarithm of the longest path. Nodes without a link to another one are
    left out. Null nodes and self-links are ignored.
    """
    shared_dir(links.sparkSession)

    def around(edges: DataFrame) -> DataFrame:
        """Edges with the smallest node next to (or at) their first end."""
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a").withColumn("least", F.least("a", "least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = around(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = around(large)
        edges = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b")))
                 .where("a != b").distinct().checkpoint())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
