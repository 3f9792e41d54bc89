"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, for links ``a``-``b`` of integer nodes.

    Returns ``node`` and ``root`` for every node that has a link to another. Links are redirected to smaller and
    smaller neighbours, in turn for the larger and the smaller ones of each node, until each component
    is a star; chains shorten by half or more each time, and no node's neighbours meet in one task.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.toDF("a", "b"))
        edges = staged(small.filter("a <> b").distinct(), "small-star")
        # Done when every node has one link, and that to a node without a smaller neighbour.
        roles = edges.select(F.col("a").alias("node"), F.lit("below").alias("role")).union(edges.select("b", F.lit("root")).distinct())
        if roles.groupBy("node").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
