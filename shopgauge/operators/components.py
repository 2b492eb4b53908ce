"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(links: DataFrame, of: DataFrame) -> DataFrame:
    """Links of every neighbour in ``links`` to the least node that ``of`` gives for the node it touches."""
    return links.join(of, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node that ``links`` (a, b) names.

    In turns, each node's larger neighbours are linked to its smallest one, then its smaller
    ones are. That leaves a star around each component's smallest node after about as many turns
    as the logarithm of the nodes. Minima are aggregated before they are joined, so a node with
    very many links loads no single task. Each turn is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = _towards_least(both.where("b > a"), least).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        own = least.select("a", F.col("least").alias("b"))
        links = _towards_least(links, least).union(own).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
