"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize, release


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect each node's greater neighbours (``large``) or smaller ones to the least node around it."""
    both = edges.union(edges.select("b", "a")) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = both.join(least, "a")
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", F.col("root").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for all nodes of ``edges`` (a, b: long).

    Rounds go on until nothing changes, which takes about as many as the
    logarithm of the longest path. Nodes without an edge to another node may be missing.
    """
    edges, before = materialize(edges.select("a", "b").where("a != b").distinct(), "edges"), None
    while True:
        last, edges = edges, materialize(_star(_star(edges, True), False).where("a != b").distinct(), "edges")
        release(last)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state
