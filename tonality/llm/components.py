"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.operators.lineage import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node in `links`, whose columns a and b name two nodes.

    Every node's neighbours are tied to the smallest of them over and over,
    first the larger neighbours, then the smaller ones, until each component is
    a star around its smallest node. This takes a few rounds, even for chains.
    Links may be repeated; those with a null or to the node itself add nothing.
    """
    def both(pairs: DataFrame) -> DataFrame:
        return pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    edges = freeze(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        around = both(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = larger.union(least).where("a != b").distinct()
        # Now each node only points down; its other targets follow to the smallest.
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(lowest.select("a", "least"))
        edges = freeze(small.distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
