"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.session import reliable_checkpoint


def _towards_least(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the least node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _flatten(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them; links point from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to one row per linked node: node, root (the least node it can reach).

    Alternates two star-building steps until the links are stars. Each step is
    two aggregations and joins over the links, whose number never grows, and
    ends in a checkpoint, so a lost executor costs one step.
    """
    links = reliable_checkpoint(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = reliable_checkpoint(_flatten(_towards_least(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
