"""How many items of each product category will sell in the coming months.

Monthly counts of one category are small and noisy, while the shop's total moves steadily. So the total is
forecast by a straight line through its daily sales in each month of the past year, and each category gets
the share that it had of that year's items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.temporal import month_start
from shopgauge.model import OrderFilter, Tables
from shopgauge.plans.filters import scoped_orders
from shopgauge.plans.reports import item_categories

#: Months that a forecast learns from.
LEARNED = 12


def demand_forecast(t: Tables, cutoff: str, months: int = 3) -> DataFrame:
    """category, month and the items expected to sell, for the ``months`` after ``cutoff``, the last day of a month.

    Only orders up to the cutoff are read. Every category that ever sold by then has its rows; one that
    sold nothing in the past year is expected to sell nothing. Months without any sale are not learned from.
    """
    start = dt.date.fromisoformat(cutoff) + dt.timedelta(days=1)
    past = OrderFilter(end=cutoff)
    month = month_start(F.col("order_purchase_timestamp")).alias("month")
    # Months before the cutoff's next one: -1 is the last month that is known.
    age = F.months_between("month", F.lit(start)).cast("int")
    sold = (
        item_categories(t, past)
        .groupBy("order_id", "category")
        .agg(F.sum("items").alias("items"))
        .join(scoped_orders(t, past).select("order_id", month), "order_id")
        .groupBy("category", "month")
        .agg(F.sum("items").alias("items"))
        .withColumn("age", age)
        .checkpoint()
    )
    recent = sold.where(F.col("age") >= -LEARNED)
    daily = recent.groupBy("month", "age").agg(F.sum("items").alias("items")).withColumn("daily", F.col("items") / F.dayofmonth(F.last_day("month")))
    trend = daily.agg(
        F.coalesce(F.regr_slope("daily", "age"), F.lit(0.0)).alias("slope"),
        F.avg("daily").alias("level"),
        F.avg("age").alias("middle"),
        F.sum("items").alias("all_items"),
    )
    coming = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    expected = trend.select("*", coming.alias("ahead")).select(
        "ahead", "all_items", F.add_months(F.lit(start), F.col("ahead")).alias("month"), "slope", "level", "middle"
    )
    total = (F.col("level") + F.col("slope") * (F.col("ahead") - F.col("middle"))) * F.dayofmonth(F.last_day("month"))
    shares = sold.groupBy("category").agg(F.sum(F.when(F.col("age") >= -LEARNED, F.col("items")).otherwise(0)).alias("items"))
    return shares.withColumn("ahead", coming).join(expected, "ahead").select(
        "category", "month", F.coalesce(F.greatest(total, F.lit(0.0)) * F.col("items") / F.col("all_items"), F.lit(0.0)).alias("forecast")
    )
