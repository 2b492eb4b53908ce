"""Do payments match what was sold? Orders whose payments differ from their items' price and freight."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.numeric import SUM_TYPE, money
from shopgauge.model import Tables


def payment_reconciliation(t: Tables) -> DataFrame:
    """Every order, of any status, that isn't stored or whose payments differ from its charges.

    Charged is price plus freight over the order's items, and paid the sum of its payments; each is 0
    without rows. Payments that name no order are one order without an id, so that the differences
    add up to all payments less all charges. The three tables are stacked and summed per order, which
    needs no join and takes missing ids as they are.
    """
    nothing = F.lit(0).cast(SUM_TYPE)
    charge = F.col("price") + F.coalesce("freight_value", nothing)
    parts = [
        t.orders.select("order_id", "order_status", F.lit(1).alias("stored")),
        t.order_items.select("order_id", charge.cast(SUM_TYPE).alias("charge")),
        t.payments.select("order_id", F.col("payment_value").cast(SUM_TYPE).alias("payment")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    orders = rows.groupBy("order_id").agg(
        F.min("order_status").alias("order_status"),
        F.count("stored").alias("stored"),
        F.count("charge").alias("items"),
        F.count("payment").alias("payments"),
        F.coalesce(F.sum("charge"), nothing).alias("charged"),
        F.coalesce(F.sum("payment"), nothing).alias("paid"),
    )
    issue = (
        F.when(F.col("stored") == 0, "unknown order")
        .when(F.col("items") == 0, "no items")
        .when(F.col("payments") == 0, "no payments")
        .when(F.col("paid") > F.col("charged"), "overpaid")
        .otherwise("underpaid")
    )
    return orders.where((F.col("stored") == 0) | (F.col("paid") != F.col("charged"))).select(
        "order_id",
        "order_status",
        money(F.col("charged")).alias("charged"),
        money(F.col("paid")).alias("paid"),
        money(F.col("paid") - F.col("charged")).alias("difference"),
        issue.alias("issue"),
    )
