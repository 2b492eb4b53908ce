"""The dashboard's headline figures for every filter a user can choose, computed in one go.

People don't add up over months, states or payment types, so orders are first summed for each person in every
cell that the person belongs to. After that each cell counts its people with a plain sum, and no
distinct count is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.temporal import month_start
from shopgauge.model import ALL, Tables
from shopgauge.plans.customers import review_stats, rfm_segment_table
from shopgauge.plans.filters import scoped_orders
from shopgauge.plans.reports import headline_figures
from shopgauge.session import stored

CELL = ("month", "state", "segment", "payment_type")
SUMS = ("revenue", "orders", "score_sum", "score_values")


def _or_all(value: str) -> Column:
    """The choices that a value belongs to: itself, if there is one, and all."""
    return F.explode(F.array_compact(F.array(F.col(value), F.lit(ALL))))


def dashboard_cube(t: Tables, segments: DataFrame | None = None) -> DataFrame:
    """The headline figures of each month, state, segment and payment type, and of all of them.

    month is null for all months; the others are 'All' for all values. An order belongs to each payment
    type that it has, with all its payments. Only combinations with an order have a row. Payments and reviews
    count once. Needs a checkpoint folder.
    """
    if segments is None:
        segments = rfm_segment_table(t)
    payments = t.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("revenue"), F.collect_set("payment_type").alias("types")
    )
    orders = (
        scoped_orders(t)
        .select("order_id", "customer_unique_id", "customer_state", month_start(F.col("order_purchase_timestamp")).alias("purchased"))
        .join(payments, "order_id")
        .join(review_stats(t.reviews).select("order_id", "score_sum", "score_values"), "order_id", "left")
        .withColumn("orders", F.lit(1))
        .join(segments.select("customer_unique_id", "customer_segment"), "customer_unique_id", "left")
    )
    orders = stored(orders, "cube-orders").withColumn("payment_type", F.explode(F.array_append("types", ALL)))
    in_state = orders.where("customer_state is not null")
    # One month or all, one state or all: each in tasks of its own, as nearly every order makes a group in each.
    people = reduce(
        DataFrame.unionByName,
        [
            rows.groupBy("customer_unique_id", "customer_segment", month.alias("month"), state.alias("state"), "payment_type")
            .agg(*[F.sum(c).alias(c) for c in SUMS])
            for month in (F.col("purchased"), F.lit(None).cast("date"))
            for rows, state in ((in_state, F.col("customer_state")), (orders, F.lit(ALL)))
        ],
    )
    cells = (
        people.withColumn("segment", _or_all("customer_segment"))
        .groupBy(*CELL)
        .agg(*[F.sum(c).alias(c) for c in SUMS], F.count("customer_unique_id").alias("people"))
    )
    return cells.select(*CELL, *headline_figures())
