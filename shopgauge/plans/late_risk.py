"""Which new orders are likely to arrive late: a logistic model of what is known when an order is placed.

It learns from orders that were bought and delivered before a date, and scores those bought from then on.
An order's features come from the order as placed (its promised date, items, buyer and sellers), never from its
status, its handover to the carrier or its delivery, so a score can't see the outcome. The fit
has a constant, so that over the orders it learns from, the mean risk is the share that was late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.temporal import epoch_seconds_between
from shopgauge.model import DELIVERED, Tables
from shopgauge.operators.skew import hot_keys, salted_join

#: Keeps weights small where few orders speak for them.
PENALTY = 0.001

DAY = 86400


def _baskets(t: Tables) -> DataFrame:
    """Per order: items, price, freight, the latest date to hand over to the carrier, sellers, and one seller's state."""
    per_order = t.order_items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.sum("price").cast("double").alias("price"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.max("shipping_limit_date").alias("handover_by"),
        F.min("seller_id").alias("seller_id"),
        (F.min("seller_id") != F.max("seller_id")).cast("double").alias("several_sellers"),
    )
    return salted_join(per_order, t.sellers.select("seller_id", "seller_state"), ["seller_id"], "left", hot=hot_keys(t.order_items, ["seller_id"]))


def order_features(t: Tables) -> tuple[DataFrame, list[str]]:
    """Every order with a purchase time and its features, some null, and the features' names."""
    bought, promised = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    season = F.dayofyear(bought) * (2 * 3.141592653589793 / 365.25)
    features = {
        "promised_days": epoch_seconds_between(bought, promised) / DAY,
        "handover_days": epoch_seconds_between(bought, F.col("handover_by")) / DAY,
        "carrier_days": epoch_seconds_between(F.col("handover_by"), promised) / DAY,
        "item_count": F.log1p("items"),
        "item_price": F.log1p("price"),
        "item_freight": F.log1p("freight"),
        "several": F.col("several_sellers"),
        "same_state": (F.col("seller_state") == F.col("customer_state")).cast("double"),
        "weekend": F.dayofweek(bought).isin(1, 7).cast("double"),
        "summer": F.sin(season),
        "spring": F.cos(season),
    }
    rows = (
        t.orders.where(bought.isNotNull())
        .join(t.customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state")), "customer_id", "left")
        .join(_baskets(t), "order_id", "left")
    )
    kept = ["order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    return rows.select(*kept, *[value.cast("double").alias(name) for name, value in features.items()]), list(features)


def _risk(learning: DataFrame, names: list[str]) -> Column:
    """The chance of being late as an expression over the features, fitted to ``learning`` with its column late.

    Where all or none were late, it is their smoothed share for every order.
    """
    measures = [f(F.col(n)).alias(f"{f.__name__}_{n}") for n in names for f in (F.avg, F.stddev)]
    known = learning.agg(F.count("*").alias("orders"), F.sum("late").alias("late"), *measures).first()
    orders, late = known["orders"], known["late"] or 0
    if late in (0, orders):
        return F.lit((late + 1) / (orders + 2))
    # A missing value counts as the average one.
    scaled = {n: F.coalesce((F.col(n) - (known[f"avg_{n}"] or 0.0)) / (known[f"stddev_{n}"] or 1.0), F.lit(0.0)) for n in names}
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(learning.select("late", *[c.alias(n) for n, c in scaled.items()]))
    model = LogisticRegression(labelCol="late", regParam=PENALTY, standardization=False).fit(rows)
    margin = sum((c * float(w) for c, w in zip(scaled.values(), model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-margin))


def late_delivery_risk(t: Tables, since: str = "2023-01-01") -> DataFrame:
    """order_id and late_risk, from 0 to 1, of every order bought on or after ``since``, whatever its status.

    Late means delivered after the promised time. Orders without a purchase time have no place in time and no row.
    Needs a checkpoint folder.
    """
    rows, names = order_features(t)
    rows = rows.checkpoint()  # the fit reads it several times
    start = F.lit(dt.datetime.fromisoformat(since)).cast("timestamp_ntz")
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    past = (F.col("order_status") == DELIVERED) & (F.col("order_purchase_timestamp") < start) & (delivered < start) & promised.isNotNull()
    risk = _risk(rows.where(past).withColumn("late", (delivered > promised).cast("double")), names)
    return rows.where(F.col("order_purchase_timestamp") >= start).select("order_id", risk.alias("late_risk"))
