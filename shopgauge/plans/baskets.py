"""What is bought together: product categories that share orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.model import OrderFilter, Tables
from shopgauge.plans.reports import item_categories


def category_affinity(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Pairs of categories that share orders in the filter, and how much more often than chance.

    Categories are those of ``category_performance``; several items of one count once in an order.
    lift compares the orders with both to what their own shares of all orders with a category
    would give by chance: 1 means no relation. An order's pairs are bounded by the shop's categories,
    however many items it has.
    """
    baskets = (
        item_categories(t, f, segments)
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
        .select("categories")
        .checkpoint()
    )
    counts = baskets.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count("*").alias("orders"))
    ordered = baskets.where(F.size("categories") > 1).select("categories", F.posexplode("categories").alias("at", "category_a"))
    later = F.slice("categories", F.col("at") + 2, F.size("categories"))
    pairs = ordered.select("category_a", F.explode(later).alias("category_b")).groupBy("category_a", "category_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("category").alias(f"category_{side}"), F.col("orders").alias(f"orders_{side}")), f"category_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.lit(baskets.count()) / chance
    return pairs.select("category_a", "category_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")).orderBy(
        F.col("orders_together").desc(), "category_a", "category_b"
    )
