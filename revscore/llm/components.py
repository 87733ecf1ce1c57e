"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the component's smallest node.

    Each step hangs nodes onto smaller neighbours: first every larger
    neighbour of a node, then the rest. The links of a component shrink to a
    star within a few steps, however long its chains are.
    """
    edges = links.where("a != b").select("a", "b")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = stored(small.where("b != least").select(F.col("b").alias("a"),
                                                        F.col("least").alias("b"))
                       .union(small.select("a", "least")).distinct())
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")
                            ).union(edges.select("b", F.lit(0), F.lit(1)))
        unsettled = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")
                                             ).where("below + above > 1")
        if unsettled.isEmpty():  # every node is a root or hangs on a single root
            roots = edges.select("b").distinct().select(F.col("b").alias("node"),
                                                        F.col("b").alias("root"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
