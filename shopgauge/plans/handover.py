"""Which sellers hand orders to the carrier too late, and what that does to their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.numeric import INTEGRAL, ratio, round2
from shopgauge.functions.temporal import epoch_seconds_between
from shopgauge.model import OrderFilter, Tables
from shopgauge.plans.filters import scoped_orders


def seller_delays(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Per seller: delivered orders, how many missed the seller's deadline and by how long, and the harm done.

    A seller's deadline in an order is the latest one of their items there; orders without a deadline or
    a handover time don't count. ``late_through_seller`` counts late orders that would have been on
    time, had they arrived earlier by as much as the seller was late.
    """
    deadlines = (
        t.order_items.where(F.col("shipping_limit_date").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.max("shipping_limit_date").alias("deadline"))
    )
    handed_over = scoped_orders(t, f, segments).where(F.col("order_delivered_carrier_date").isNotNull())
    overrun = F.greatest(epoch_seconds_between(F.col("deadline"), F.col("order_delivered_carrier_date")), F.lit(0))
    lateness = epoch_seconds_between(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    missed, late = F.col("overrun") > 0, F.col("lateness") > 0
    return (
        deadlines.join(handed_over, "order_id")
        .select("seller_id", overrun.alias("overrun"), lateness.alias("lateness"))
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(missed).alias("missed_deadlines"),
            F.sum(F.col("overrun").cast(INTEGRAL)).alias("seconds"),
            F.count_if(late).alias("late_orders"),
            F.count_if(late & missed & (F.col("lateness") <= F.col("overrun"))).alias("late_through_seller"),
        )
        .select(
            "seller_id",
            "orders",
            "missed_deadlines",
            round2(ratio(F.col("seconds"), F.col("missed_deadlines") * 3600)).alias("mean_overrun_hours"),
            "late_orders",
            "late_through_seller",
        )
    )
