"""Approximate variants for very large tables.

Exact distinct counts need a shuffle of every distinct value; HyperLogLog++
sketches (``approx_count_distinct``) merge in fixed memory per group instead.
Sums, means and medians that the business reads as money stay exact, except
the approximate median, which uses Spark's quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.numeric import round2
from shopgauge.model import Tables
from shopgauge.operators.quality import median_report
from shopgauge.plans.reports import global_kpis

# Relative standard deviation of the distinct-count sketch: the 2% bound on
# whole-table counts is four standard deviations.
GLOBAL_RSD = 0.005
# A per-seller sketch has up to 2^14 registers: a relative standard deviation of
# 0.8%, so the 5% bound is six of them. It grows with the values it has seen, so
# the many sellers with few values take little room.
SELLER_LG_REGISTERS = 14
# Distinct counts the sketch puts below this are recounted exactly; at 1%
# error a true count under 100 never reaches it.
EXACT_BELOW = 200


def approx_global_kpis(t: Tables) -> DataFrame:
    """global_kpis with sketched distinct counts of orders and people."""
    return global_kpis(t, approx_rsd=GLOBAL_RSD)


def approx_seller_profile(t: Tables) -> DataFrame:
    """seller_profile for every seller with sketched distinct counts; GMV exact.

    Sketches are used where they pay off, for sellers with many distinct
    values. A seller whose sketch reports fewer than ``EXACT_BELOW`` values gets
    an exact count from a second, small pass over just its rows, so counts
    under 100 are always exact.
    """
    items = t.order_items.select(
        "seller_id", "order_id", "product_id", (F.col("price") + F.col("freight_value")).alias("value")
    ).join(t.orders.select("order_id", "customer_id"), "order_id", "left")
    counted = ("order_id", "product_id", "customer_id")
    names = ("total_orders", "unique_products", "unique_customers")
    sketch = items.groupBy("seller_id").agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, SELLER_LG_REGISTERS)).alias(f"a_{n}") for c, n in zip(counted, names)],
        F.sum("value").alias("gmv"),
    )
    small = sketch.where(F.least(*[F.col(f"a_{n}") for n in names]) < EXACT_BELOW).select("seller_id")
    exact = (
        items.join(small, "seller_id", "left_semi")
        .groupBy("seller_id")
        .agg(*[F.count_distinct(c).alias(f"e_{n}") for c, n in zip(counted, names)])
    )
    sales = sketch.join(exact, "seller_id", "left").select(
        "seller_id",
        "gmv",
        *[
            F.when(F.col(f"a_{n}") < EXACT_BELOW, F.col(f"e_{n}")).otherwise(F.col(f"a_{n}")).alias(n)
            for n in names
        ],
    )
    return t.sellers.join(sales, "seller_id", "left").select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
        F.coalesce(round2(F.col("gmv")), F.lit(0).cast("decimal(18,2)")).alias("seller_gmv"),
    )


def approx_impute_median(t: Tables) -> DataFrame:
    """impute_median with sketched medians (rank error well under 1% of N); fill counts exact."""
    return median_report(t.products, approximate=True)
