"""The dashboard's shared filter: bounds, options and the scoped order set.

Every dashboard report starts from ``order_scope``: delivered orders (status
exactly 'delivered') with a purchase time and a customer record, narrowed by
the optional date, state, lifetime-segment and payment-type filters. The
segment and payment filters select *orders* through semi joins, so a filtered
order's other payments still count in later measures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.model import DELIVERED, OrderFilter, Tables


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def order_date_bounds(t: Tables) -> DataFrame:
    """Earliest and latest purchase date over all orders of every status."""
    return t.orders.agg(
        F.min("order_purchase_timestamp").cast("date").alias("min_date"),
        F.max("order_purchase_timestamp").cast("date").alias("max_date"),
    )


def filter_options(t: Tables) -> DataFrame:
    """Selectable states and payment types, exactly as stored, sorted within each dimension."""
    states = t.customers.select(F.lit("state").alias("dimension"), F.col("customer_state").alias("value"))
    types = t.payments.select(F.lit("payment_type").alias("dimension"), F.col("payment_type").alias("value"))
    rank = F.when(F.col("dimension") == "state", 0).otherwise(1)
    return (
        states.unionByName(types)
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy(rank, F.col("value"))
    )


def purchase_date_between(ts_col: str, start=None, end=None):
    """Inclusive date bounds on a timestamp, written as a pushable timestamp range."""
    cond = F.col(ts_col).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts_col) >= F.lit(dt.datetime.combine(_as_date(start), dt.time())).cast("timestamp_ntz"))
    if end is not None:
        upper = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
        cond = cond & (F.col(ts_col) < F.lit(upper).cast("timestamp_ntz"))
    return cond


# Stored snapshots partition orders by this column (first day of the purchase month).
PURCHASE_MONTH = "purchase_month"


def orders_in_dates(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Orders whose purchase date lies within the inclusive bounds (null times never pass).

    On stored snapshots, orders carry their purchase month as a partition
    column; the bounds are then also applied to it so whole months are pruned
    at the scan.
    """
    cond = purchase_date_between("order_purchase_timestamp", start, end)
    if PURCHASE_MONTH in orders.columns:
        if start is not None:
            cond = cond & (F.col(PURCHASE_MONTH) >= F.lit(_as_date(start).replace(day=1)))
        if end is not None:
            cond = cond & (F.col(PURCHASE_MONTH) <= F.lit(_as_date(end).replace(day=1)))
    return orders.where(cond)


def filter_by_date(t: Tables, start=None, end=None) -> DataFrame:
    """Orders (any status) whose purchase date lies within the inclusive bounds.

    Null purchase times never pass, even without bounds.
    """
    return orders_in_dates(t.orders, start, end).select(
        "order_id", "order_status", "order_purchase_timestamp"
    )


def filter_by_state(t: Tables, state: str) -> DataFrame:
    """Orders (any status) whose customer record's state equals ``state`` exactly."""
    records = t.customers.where(F.col("customer_state") == F.lit(state)).select("customer_id", "customer_state")
    return t.orders.select("order_id", "customer_id").join(records, "customer_id", "inner").select(
        "order_id", "customer_id", "customer_state"
    )


def segment_people(segments: DataFrame, segment: str) -> DataFrame:
    return segments.where(F.col("customer_segment") == F.lit(segment)).select("customer_unique_id")


def filter_by_segment(t: Tables, segment: str, segments: DataFrame | None = None) -> DataFrame:
    """Orders (any status) of people in a lifetime RFM segment, scored over everyone."""
    if segments is None:
        from shopgauge.plans.customers import rfm_segment_table

        segments = rfm_segment_table(t)
    records = t.customers.select("customer_id", "customer_unique_id").join(
        segment_people(segments, segment), "customer_unique_id", "left_semi"
    )
    return t.orders.select("order_id", "customer_id").join(records, "customer_id", "inner").select(
        "order_id", "customer_unique_id"
    )


def filter_by_payment_type(t: Tables, payment_type: str) -> DataFrame:
    """Orders (any status) with at least one payment of exactly that type."""
    paid = t.payments.where(F.col("payment_type") == F.lit(payment_type)).select("order_id")
    return t.orders.select("order_id").join(paid, "order_id", "left_semi")


def scoped_orders(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Delivered orders in the filter, with all order columns plus the customer's person and state."""
    f = f or OrderFilter()
    orders = orders_in_dates(t.orders, f.active_start, f.active_end).where(
        F.col("order_status") == F.lit(DELIVERED)
    )
    records = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    if f.active_state is not None:
        records = records.where(F.col("customer_state") == F.lit(f.active_state))
    if f.active_segment is not None:
        if segments is None:
            from shopgauge.plans.customers import rfm_segment_table

            segments = rfm_segment_table(t)
        records = records.join(segment_people(segments, f.active_segment), "customer_unique_id", "left_semi")
    scoped = orders.join(records, "customer_id", "inner")
    if f.active_payment_type is not None:
        paid = t.payments.where(F.col("payment_type") == F.lit(f.active_payment_type)).select("order_id")
        scoped = scoped.join(paid, "order_id", "left_semi")
    return scoped


def order_scope(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """The filtered delivered orders every dashboard report starts from."""
    return scoped_orders(t, f, segments).select("order_id", "customer_id", "customer_unique_id", "customer_state")
