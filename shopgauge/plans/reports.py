"""Business reports: whole-business totals and the filtered dashboard panels.

The whole-business reports (global_kpis, monthly_sales, state_sales,
top_raw_categories) cover every order status and take no filter. The
dashboard panels start from ``order_scope`` and so cover delivered orders
only; similarly named reports therefore give different numbers.

Payments and reviews are reduced to one row per order before they meet the
order scope, so no join multiplies rows and the heavy tables shuffle once, on
order_id. Means and rates are exact decimal quotients rounded half up once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.numeric import INTEGRAL, exact_mean, percent, ratio, round2, share
from shopgauge.functions.temporal import epoch_seconds_between, month_start
from shopgauge.model import OrderFilter, Tables
from shopgauge.operators.skew import hot_keys, salted_join
from shopgauge.plans.customers import payment_stats, review_stats
from shopgauge.plans.filters import scoped_orders


def _zero():
    return F.lit(0).cast("decimal(18,2)")


# ---------------------------------------------------------------- all statuses


def global_kpis(t: Tables, approx_rsd: float | None = None) -> DataFrame:
    """Whole-business totals, each from its own table.

    Every table is reduced to one row first; the four rows are then stacked and
    combined. With ``approx_rsd`` the two distinct counts use HyperLogLog++
    sketches of that relative error.
    """
    if approx_rsd is None:
        distinct = F.count_distinct
    else:
        def distinct(c):
            return F.approx_count_distinct(c, approx_rsd)
    parts = [
        t.payments.agg(F.sum("payment_value").alias("revenue")),
        t.orders.agg(distinct("order_id").alias("orders")),
        t.customers.agg(distinct("customer_unique_id").alias("people")),
        t.reviews.agg(exact_mean(F.col("review_score"), integral=True).alias("average_rating")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return totals.select(
        round2(F.col("revenue")).alias("total_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
        F.col("people").cast("bigint").alias("total_customers"),
        round2(ratio(F.col("revenue"), F.col("orders"))).alias("average_order_value"),
        F.col("average_rating"),
    )


def monthly_sales(t: Tables) -> DataFrame:
    """Paid orders of every status by purchase month (a timestamp), oldest first."""
    month = month_start(F.col("order_purchase_timestamp")).cast("timestamp_ntz")
    return (
        t.orders.select("order_id", "order_purchase_timestamp")
        .join(payment_stats(t.payments), "order_id", "inner")
        .groupBy(month.alias("month"))
        .agg(F.sum("pay_sum").alias("revenue"), F.count_distinct("order_id").alias("orders"))
        .select(
            "month",
            round2(F.col("revenue")).alias("total_revenue"),
            F.col("orders").cast("bigint").alias("total_orders"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def state_sales(t: Tables) -> DataFrame:
    """Paid orders of every status by customer state, smallest revenue first."""
    return (
        t.customers.select("customer_id", "customer_state")
        .join(t.orders.select("order_id", "customer_id"), "customer_id", "inner")
        .join(payment_stats(t.payments), "order_id", "inner")
        .groupBy("customer_state")
        .agg(F.sum("pay_sum").alias("revenue"), F.count_distinct("order_id").alias("orders"))
        .select(
            "customer_state",
            round2(F.col("revenue")).alias("total_revenue"),
            F.col("orders").cast("bigint").alias("total_orders"),
        )
        .orderBy(F.col("total_revenue").asc(), F.col("customer_state").asc_nulls_last())
    )


def top_raw_categories(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` untranslated categories with the highest item sales, every status.

    Items are first reduced per product, so the join to products moves one row
    per sold product instead of one per item, whatever the product's popularity.
    """
    per_product = t.order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("sales")
    )
    return (
        per_product.join(t.products.select("product_id", "product_category_name"), "product_id", "inner")
        .groupBy("product_category_name")
        .agg(F.sum("items").alias("items"), F.sum("sales").alias("sales"))
        .select(
            "product_category_name",
            F.col("items").cast("bigint").alias("products_sold"),
            round2(F.col("sales")).alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc(), F.col("product_category_name").asc())
        .limit(n)
    )


# ---------------------------------------------------------------- dashboard panels


def executive_kpis(
    t: Tables, f: OrderFilter | None = None, count_once: bool = False, segments: DataFrame | None = None
) -> DataFrame:
    """Headline figures over the filtered, paid, delivered orders.

    By default an order's payments and reviews pair up, as the headline figures
    are defined, so revenue counts once per review and a score once per payment;
    ``count_once=True`` counts each payment and review once.
    """
    scope = scoped_orders(t, f, segments).select("order_id", "customer_unique_id")
    return executive_kpis_of(
        scope.join(payment_stats(t.payments), "order_id", "inner").join(review_stats(t.reviews), "order_id", "left"), count_once
    )


def executive_kpis_of(rows: DataFrame, count_once: bool = False) -> DataFrame:
    """The headline figures of paid orders that have their payment and review totals."""
    if count_once:
        pay_w = rev_w = F.lit(1)
    else:
        pay_w = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
        rev_w = F.col("pay_rows")
    totals = rows.agg(
        F.sum(F.col("pay_sum") * pay_w).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("people"),
        F.sum(F.col("score_sum") * rev_w).alias("score_sum"),
        F.sum(F.col("score_values") * rev_w).alias("score_values"),
    )
    return totals.select(*headline_figures())


def headline_figures() -> list[Column]:
    """The headline figures from sums of revenue, orders, people and scores."""
    return [
        F.coalesce(round2(F.col("revenue")), _zero()).alias("total_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
        F.col("people").cast("bigint").alias("total_customers"),
        F.coalesce(round2(ratio(F.col("revenue"), F.col("orders"))), _zero()).alias("average_order_value"),
        F.coalesce(round2(ratio(F.col("score_sum"), F.col("score_values"))), _zero()).alias("average_rating"),
    ]


def _scoped_payment_sums(t: Tables, f, segments) -> DataFrame:
    scope = scoped_orders(t, f, segments).select("order_id", "customer_state", "order_purchase_timestamp")
    return scope.join(payment_stats(t.payments), "order_id", "inner")


def monthly_revenue(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Filtered delivered revenue by purchase month (first day, a date), oldest first."""
    return monthly_revenue_of(_scoped_payment_sums(t, f, segments))


def monthly_revenue_of(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.sum("pay_sum").alias("revenue"))
        .select("month", round2(F.col("revenue")).alias("revenue"))
        .orderBy("month")
    )


def state_revenue(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Filtered delivered revenue by customer state, largest first."""
    return state_revenue_of(_scoped_payment_sums(t, f, segments))


def state_revenue_of(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(F.col("customer_state").alias("state"))
        .agg(F.sum("pay_sum").alias("revenue"))
        .select("state", round2(F.col("revenue")).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("state").asc())
    )


def top_states(t: Tables, f: OrderFilter | None = None, n: int = 15, segments: DataFrame | None = None) -> DataFrame:
    """The first ``n`` rows of state_revenue."""
    return state_revenue(t, f, segments).limit(n)


def item_categories(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """order_id, category, revenue and items of each product in the filtered orders.

    The category is the English name, else the stored one ('Unknown' when the
    product has none). A product id stored twice matches twice.
    """
    return item_categories_of(t, scoped_orders(t, f, segments).select("order_id"))


def item_categories_of(t: Tables, scope: DataFrame) -> DataFrame:
    """item_categories of the orders whose order_id is in ``scope``."""
    per_order_product = (
        t.order_items.select("order_id", "product_id", "price")
        .join(scope, "order_id", "left_semi")
        .groupBy("order_id", "product_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    )
    category = F.coalesce(F.col("product_category_name_english"), F.col("product_category_name"))
    products = t.products.select("product_id", "product_category_name")
    # A product in a third of all orders still spreads over many join tasks.
    return (
        salted_join(per_order_product, products, ["product_id"], "inner", hot=hot_keys(t.order_items, ["product_id"]))
        .join(t.translation, "product_category_name", "left")
        .where(category.isNotNull())
        .select("order_id", category.alias("category"), "revenue", "items")
    )


def category_performance(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Filtered delivered item revenue, orders and units by translated category."""
    return category_performance_of(item_categories(t, f, segments))


def category_performance_of(items: DataFrame) -> DataFrame:
    return (
        items.groupBy("category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("items").alias("items"),
        )
        .select(
            "category",
            round2(F.col("revenue")).alias("revenue"),
            F.col("orders").cast("bigint").alias("orders"),
            F.col("items").cast("bigint").alias("items_sold"),
            round2(ratio(F.col("revenue"), F.col("orders"))).alias("revenue_per_order"),
        )
        .orderBy(F.col("revenue").desc(), F.col("category").asc())
    )


def category_totals(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """One-row summary of category_performance; no row when it is empty."""
    return category_totals_of(category_performance(t, f, segments))


def category_totals_of(rows: DataFrame) -> DataFrame:
    summary = rows.agg(
        F.count(F.lit(1)).alias("total_categories"),
        F.sum("items_sold").alias("total_items"),
        F.sum("revenue").alias("total_product_revenue"),
        F.min_by(
            "category", F.struct((-F.col("revenue")).alias("r"), F.col("category").alias("c"))
        ).alias("top_category"),
    )
    return summary.where(F.col("total_categories") > 0).select(
        F.col("total_categories").cast("bigint").alias("total_categories"),
        F.col("total_items").cast("bigint").alias("total_items"),
        F.col("total_product_revenue").cast("decimal(18,2)").alias("total_product_revenue"),
        "top_category",
    )


def top_categories(
    t: Tables, f: OrderFilter | None = None, by: str = "revenue", n: int = 10, segments: DataFrame | None = None
) -> DataFrame:
    """The ``n`` highest-revenue categories, listed by revenue or re-sorted by units.

    The units ranking never brings in categories outside the revenue top ``n``.
    """
    top = category_performance(t, f, segments).limit(n)
    if by == "revenue":
        return top
    if by == "items":
        return top.orderBy(F.col("items_sold").desc(), F.col("category").asc())
    raise ValueError(f"by must be 'revenue' or 'items', not {by!r}")


def payment_methods(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """All payment rows of the scoped orders by type: count, value, mean value, mean installments."""
    return payment_methods_of(t.payments.join(scoped_orders(t, f, segments).select("order_id"), "order_id", "left_semi"))


def payment_methods_of(payments: DataFrame) -> DataFrame:
    return (
        payments.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("payment_value").alias("value"),
            exact_mean(F.col("payment_value")).alias("average_transaction"),
            exact_mean(F.col("payment_installments"), integral=True).alias("average_installments"),
        )
        .select(
            "payment_type",
            F.col("transactions").cast("bigint").alias("transactions"),
            round2(F.col("value")).alias("total_value"),
            "average_transaction",
            "average_installments",
        )
        .orderBy(F.col("total_value").desc(), F.col("payment_type").asc())
    )


def payment_shares(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """payment_methods plus each type's unrounded share of value and of transactions.

    The totals come from a window over the already aggregated rows, one per
    payment type, so no join is needed.
    """
    return payment_shares_of(payment_methods(t, f, segments))


def payment_shares_of(rows: DataFrame) -> DataFrame:
    everything = Window.partitionBy()
    return rows.select(
        *rows.columns,
        share(F.col("total_value"), F.sum("total_value").over(everything)).alias("revenue_share"),
        share(F.col("transactions"), F.sum("transactions").over(everything)).alias("transaction_share"),
    ).orderBy(F.col("total_value").desc(), F.col("payment_type").asc())


def payment_totals(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """One-row summary of payment_methods; no row when it is empty."""
    return payment_totals_of(payment_methods(t, f, segments))


def payment_totals_of(rows: DataFrame) -> DataFrame:
    summary = rows.agg(
        F.sum("total_value").alias("total_payment_value"),
        F.sum("transactions").alias("total_transactions"),
        F.count(F.lit(1)).alias("payment_methods"),
    )
    return summary.where(F.col("payment_methods") > 0).select(
        F.col("total_payment_value").cast("decimal(18,2)").alias("total_payment_value"),
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        F.col("payment_methods").cast("bigint").alias("payment_methods"),
    )


def _delivered_rows(t: Tables, f, segments) -> DataFrame:
    return delivered_rows_of(scoped_orders(t, f, segments))


def delivered_rows_of(scope: DataFrame) -> DataFrame:
    """Scoped orders that have a delivery time, with their seconds and whether they were late."""
    scope = scope.where(F.col("order_delivered_customer_date").isNotNull())
    late = F.coalesce(
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False)
    )
    return scope.select(
        "order_id",
        "customer_state",
        epoch_seconds_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias(
            "seconds"
        ),
        late.alias("late"),
    )


def _delivery_measures():
    return [
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("seconds").cast(INTEGRAL)).alias("seconds"),
        F.count("seconds").alias("timed"),
        F.count_if(F.col("late")).alias("late"),
        F.count(F.lit(1)).alias("rows"),
    ]


def delivery_days(seconds, timed):
    """Exact mean delivery days from summed seconds and the number of timed orders."""
    return round2(ratio(seconds, timed.cast(INTEGRAL) * F.lit(86400)))


def delivery_kpis(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Delivered orders, mean delivery days, late rate and on-time rate over the scope.

    Days are fractional (seconds / 86400). Late means delivered strictly after
    the estimate timestamp; a null estimate counts as on time and stays in the
    count. With no orders every figure is 0.
    """
    return delivery_kpis_of(_delivered_rows(t, f, segments))


def delivery_kpis_of(rows: DataFrame) -> DataFrame:
    m = rows.agg(*_delivery_measures())
    late_rate = round2(percent(F.col("late"), F.col("rows")))
    on_time = F.when(
        F.col("rows") > 0, F.greatest(F.lit(0).cast("decimal(18,2)"), (F.lit(100) - late_rate).cast("decimal(18,2)"))
    )
    return m.select(
        F.col("orders").cast("bigint").alias("delivered_orders"),
        F.coalesce(delivery_days(F.col("seconds"), F.col("timed")), _zero()).alias("average_delivery_days"),
        F.coalesce(late_rate, _zero()).alias("late_delivery_rate"),
        F.coalesce(on_time, _zero()).alias("on_time_rate"),
    )


def delivery_by_state(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Delivery performance per customer state, slowest first."""
    return delivery_by_state_of(_delivered_rows(t, f, segments))


def delivery_by_state_of(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(F.col("customer_state").alias("state"))
        .agg(*_delivery_measures())
        .select(
            "state",
            F.col("orders").cast("bigint").alias("delivered_orders"),
            delivery_days(F.col("seconds"), F.col("timed")).alias("average_delivery_days"),
            round2(percent(F.col("late"), F.col("rows"))).alias("late_delivery_rate"),
        )
        .orderBy(F.col("average_delivery_days").desc(), F.col("state").asc())
    )


def delivery_rankings(
    t: Tables, f: OrderFilter | None = None, by: str = "speed", n: int = 15, segments: DataFrame | None = None
) -> DataFrame:
    """The ``n`` fastest-delivery states, or the ``n`` with the highest late rate."""
    rows = delivery_by_state(t, f, segments)
    if by == "speed":
        return rows.orderBy(F.col("average_delivery_days").asc(), F.col("state").asc()).limit(n)
    if by == "late":
        return rows.orderBy(F.col("late_delivery_rate").desc(), F.col("state").asc()).limit(n)
    raise ValueError(f"by must be 'speed' or 'late', not {by!r}")


def delivery_by_seller(t: Tables, f: OrderFilter | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Delivery performance per seller over the scoped orders they sold into, slowest first.

    An order with items from several sellers counts once for each of them.
    The (seller, order) pairs are made distinct before they meet the orders,
    and the per-seller measures are partial aggregates, so a seller with a
    large share of the items never lands on one task whole.
    """
    delivered = _delivered_rows(t, f, segments).select("order_id", "seconds", "late")
    pairs = t.order_items.select("seller_id", "order_id").distinct()
    return (
        pairs.join(delivered, "order_id", "inner")
        .groupBy("seller_id")
        .agg(*_delivery_measures())
        .select(
            "seller_id",
            F.col("orders").cast("bigint").alias("delivered_orders"),
            delivery_days(F.col("seconds"), F.col("timed")).alias("average_delivery_days"),
            round2(percent(F.col("late"), F.col("rows"))).alias("late_delivery_rate"),
        )
        .orderBy(F.col("average_delivery_days").desc(), F.col("seller_id").asc())
    )
