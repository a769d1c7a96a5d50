"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def are_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a target that has none of its own."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("links")),
                                          F.struct(F.col("target").alias("end"), F.lit(0).alias("links")))).alias("x"))
    counts = ends.groupBy("x.end").agg(F.sum("x.links").alias("links"), F.count("*").alias("times"))
    return counts.where("links > 0 and times > 1").count() == 0


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    ways = F.array(F.struct("node", "target"), F.struct(F.col("target").alias("node"), F.col("node").alias("target")))
    both = links.select(F.explode(ways).alias("way")).select("way.*")
    least = both.groupBy("node").agg(F.min("target").alias("least")).withColumn("least", F.least("node", "least"))
    return (both.where("target > node").join(least, "node")
            .select(F.col("target").alias("node"), F.col("least").alias("target")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("node", "target").alias("node"), F.least("node", "target").alias("target"))
    least = down.groupBy("node").agg(F.min("target").alias("least"))
    moved = down.join(least, "node").where("target != least").select(F.col("target").alias("node"), F.col("least").alias("target"))
    return moved.union(least.select("node", F.col("least").alias("target"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the least node that each linked node reaches.

    ``links`` has the columns node and target, in any direction; repeated links and links of a node
    to itself do no harm. Nodes that are their own component are not returned. Each round is
    checkpointed, and rounds end when each component is a star around its least node.
    """
    links = (links.where("node != target").select(F.greatest("node", "target").alias("node"), F.least("node", "target").alias("target"))
             .distinct().checkpoint())
    while not are_stars(links):
        links = small_star(large_star(links)).checkpoint()
    return links.select("node", F.col("target").alias("component"))
