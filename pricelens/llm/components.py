"""Connected components of a graph that is as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import new_work_dir


def _unsettled(edges: DataFrame) -> int:
    """Nodes that keep the edges from being stars: those with two parents, or with a parent and a child."""
    ends = edges.selectExpr("a as node", "1 as parents", "0 as children").union(edges.selectExpr("b", "0", "1"))
    nodes = ends.groupBy("node").agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
    return nodes.where("parents > 1 or parents = 1 and children = 1").count()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the smallest node it reaches.

    Alternates large-star and small-star steps, which shrink long chains to stars in a
    number of passes that grows with the logarithm of the graph. Every pass is written as a
    table, which cuts its lineage; only one count per pass comes to the driver. The session
    needs a checkpoint folder.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")

    def stored(frame: DataFrame, step: int) -> DataFrame:
        frame.where("a <> b").distinct().write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    step = 0
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), step)
    while _unsettled(edges):
        step += 1
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low")), step)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
