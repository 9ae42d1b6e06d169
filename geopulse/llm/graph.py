"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import written
from geopulse.operators.joins import broadcast_if_bounded


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is its smallest node.

    Each round points all neighbours of a node to the smallest of them, first
    the larger neighbours and then the smaller ones, until only stars are left.
    A node's neighbours are met by a minimum and a join, never as one list. The
    minima are written first, so that Spark can split a node with very many.
    """
    def small(least: DataFrame) -> DataFrame:
        return broadcast_if_bounded(written(least, "least-neighbours"))

    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.filter("b > a").join(small(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(small(least), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                   .filter("a <> b").distinct())
        edges = written(smaller, "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends)
