"""Where customers and sellers are, and how distance shapes delivery.

The geolocation export holds many observed coordinates per postal prefix,
with exact copies and a few stray points far away. A prefix's location is the
median latitude and longitude of its distinct observations, which ignores the
strays; the medians come from Spark's mergeable quantile sketch, so a prefix
with a huge share of the rows still aggregates partially on every task.

An order's distance is the largest great-circle distance between the
customer's prefix and the prefixes of the order's sellers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.model import OrderFilter, Tables
from shopgauge.operators.skew import hot_keys, salted_join
from shopgauge.plans.filters import scoped_orders
from shopgauge.plans.reports import delivery_days
from shopgauge.functions.numeric import INTEGRAL, percent, round2
from shopgauge.functions.temporal import epoch_seconds_between

EARTH_RADIUS_KM = 6371.0
# Upper bounds (km) of the distance bands, in order; the last band is open.
DISTANCE_BANDS = (50, 200, 500, 1000)
# Relative rank accuracy of the median sketch (1 / accuracy of the rank).
MEDIAN_ACCURACY = 10000


def zip_locations(t: Tables) -> DataFrame:
    """Per postal prefix: median latitude and longitude of its distinct observations."""
    distinct = t.geolocation.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng").distinct()
    return distinct.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.percentile_approx("geolocation_lat", 0.5, MEDIAN_ACCURACY).alias("lat"),
        F.percentile_approx("geolocation_lng", 0.5, MEDIAN_ACCURACY).alias("lng"),
        F.count(F.lit(1)).cast("bigint").alias("observations"),
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding overshoot; a missing coordinate keeps the distance null
    # (``least`` would skip the null and return the bound).
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(root > 1, F.lit(1.0)).otherwise(root))


def distance_band(km: Column) -> Column:
    """Label of the distance band, e.g. '0-50 km', '1000+ km', or 'unknown'."""
    expr = F.when(km.isNull(), F.lit("unknown"))
    lower = 0
    for upper in DISTANCE_BANDS:
        expr = expr.when(km < upper, F.lit(f"{lower}-{upper} km"))
        lower = upper
    return expr.otherwise(F.lit(f"{lower}+ km"))


def order_distances(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Scoped delivered orders with the largest customer-seller distance in km (null if unknown)."""
    places = zip_locations(t)
    scope = scoped_orders(t, f, segments).where(F.col("order_delivered_customer_date").isNotNull())
    customers = scope.join(
        t.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")),
        "customer_id",
        "inner",
    ).join(places.select("zip_code_prefix", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")),
           "zip_code_prefix", "left")
    items = t.order_items.select("order_id", "seller_id").join(scope.select("order_id"), "order_id", "left_semi")
    sellers = t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"))
    # A seller with a large share of the items is spread over several tasks.
    seller_places = salted_join(items.distinct(), sellers, ["seller_id"], "left", hot=hot_keys(items, ["seller_id"]))
    seller_places = seller_places.join(
        places.select("zip_code_prefix", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
        "zip_code_prefix",
        "left",
    )
    pairs = customers.join(seller_places.select("order_id", "s_lat", "s_lng"), "order_id", "left")
    return pairs.groupBy(
        "order_id", "customer_state", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).agg(F.max(haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))).alias("distance_km"))


def delivery_by_distance(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Delivery performance of the scoped orders per customer-seller distance band, nearest first."""
    rows = order_distances(t, f, segments).select(
        "order_id",
        distance_band(F.col("distance_km")).alias("distance_band"),
        F.col("distance_km"),
        epoch_seconds_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias(
            "seconds"
        ),
        F.coalesce(
            F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False)
        ).alias("late"),
    )
    return (
        rows.groupBy("distance_band")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("seconds").cast(INTEGRAL)).alias("seconds"),
            F.count("seconds").alias("timed"),
            F.count_if(F.col("late")).alias("late"),
            F.min("distance_km").alias("nearest"),
        )
        .select(
            "distance_band",
            F.col("orders").cast("bigint").alias("delivered_orders"),
            delivery_days(F.col("seconds"), F.col("timed")).alias("average_delivery_days"),
            round2(percent(F.col("late"), F.col("orders"))).alias("late_delivery_rate"),
            F.col("nearest"),
        )
        .orderBy(F.col("nearest").asc_nulls_last())
        .drop("nearest")
    )
