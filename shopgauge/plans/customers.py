"""Customer models: the per-record summary view and RFM segmentation.

Two identities matter: orders point to a customer *record* (``customer_id``);
``customer_unique_id`` is the *person*, who may own many records. The summary
groups by record, RFM by person.

The summary keeps the customer360 view's payment x review fan-out by default:
an order's payments and reviews are paired, so revenue repeats once per review
and scores once per payment. Instead of materialising those pairs, each order
is reduced to exact sums and counts first and the pair multiplicities are
applied arithmetically; ``count_once=True`` drops the multiplicities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.numeric import INTEGRAL, exact_sum, money, ratio, round2
from shopgauge.model import DELIVERED, SEGMENT_ORDER, Tables
from shopgauge.operators.ranking import ROWS_PER_BUCKET, SortKey, ntiles
from shopgauge.plans.filters import orders_in_dates
from shopgauge.session import stored


def payment_stats(payments: DataFrame) -> DataFrame:
    """Per order: exact payment sum, non-null value count and payment row count."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("pay_sum"),
        F.count("payment_value").alias("pay_values"),
        F.count(F.lit(1)).alias("pay_rows"),
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per order: exact score sum, non-null score count, review row count, best score."""
    return reviews.groupBy("order_id").agg(
        F.sum(F.col("review_score").cast(INTEGRAL)).alias("score_sum"),
        F.count("review_score").alias("score_values"),
        F.count(F.lit(1)).alias("review_rows"),
        F.max("review_score").alias("best_score"),
    )


def order_measures(orders: DataFrame, payments: DataFrame, reviews: DataFrame, count_once: bool) -> DataFrame:
    """Orders with payment and review totals, weighted as the paired rows would count them.

    A side without rows counts as one null row, so an unreviewed order's
    payments count once and an unpaid order's scores count once.
    """
    pay = payment_stats(payments)
    rev = review_stats(reviews)
    joined = orders.join(pay, "order_id", "left").join(rev, "order_id", "left")
    if count_once:
        pay_weight = rev_weight = F.lit(1)
    else:
        pay_weight = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
        rev_weight = F.greatest(F.coalesce(F.col("pay_rows"), F.lit(0)), F.lit(1))
    return joined.select(
        *orders.columns,
        (F.col("pay_sum") * pay_weight).alias("w_pay_sum"),
        (F.col("pay_values") * pay_weight).alias("w_pay_values"),
        (F.col("score_sum") * rev_weight).alias("w_score_sum"),
        (F.col("score_values") * rev_weight).alias("w_score_values"),
        F.col("pay_rows"),
        F.col("best_score"),
    )


def customer_summary(t: Tables, count_once: bool = False) -> DataFrame:
    """One row per customer record over its orders of every status.

    total_orders counts distinct orders; total_revenue sums payments (0 if none);
    average_order_value is the mean payment row (0 if none); last_purchase_date
    is the latest purchase time; average_review_score the mean non-null score
    (0 if none). Money and means are rounded half up to cents.
    """
    orders = t.orders.select("order_id", "customer_id", "order_purchase_timestamp")
    measures = order_measures(orders, t.payments, t.reviews, count_once)
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        t.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
        .join(measures, "customer_id", "left")
        .groupBy("customer_id", "customer_unique_id", "customer_city", "customer_state")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("w_pay_sum").alias("revenue"),
            F.sum("w_pay_values").alias("pay_values"),
            F.max("order_purchase_timestamp").alias("last_purchase_date"),
            F.sum("w_score_sum").alias("score_sum"),
            F.sum("w_score_values").alias("score_values"),
        )
        .select(
            "customer_id",
            "customer_unique_id",
            "customer_city",
            "customer_state",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            F.coalesce(round2(F.col("revenue")), zero).alias("total_revenue"),
            F.coalesce(round2(ratio(F.col("revenue"), F.col("pay_values"))), zero).alias(
                "average_order_value"
            ),
            F.col("last_purchase_date"),
            F.coalesce(round2(ratio(F.col("score_sum"), F.col("score_values"))), zero).alias(
                "average_review_score"
            ),
        )
    )


def top_customers(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` customer records with the highest revenue (ties by customer_id)."""
    return (
        customer_summary(t)
        .orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
        .limit(n)
        .select(
            "customer_id",
            "customer_city",
            "customer_state",
            "total_orders",
            "total_revenue",
            "average_order_value",
        )
    )


def rfm_metrics(t: Tables) -> DataFrame:
    """Per person, over delivered orders with at least one payment row.

    last_purchase_date is the date of the latest purchase time, frequency the
    number of distinct orders, monetary the sum of their payments (cents).
    """
    pay = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("pay_sum"))
    orders = t.orders.where(F.col("order_status") == F.lit(DELIVERED)).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    people = t.customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id"
    )
    return (
        orders.join(pay, "order_id", "inner")
        .join(people, "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last_ts"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("pay_sum").alias("monetary"),
        )
        .select(
            "customer_unique_id",
            F.col("last_ts").cast("date").alias("last_purchase_date"),
            F.col("frequency").cast("bigint").alias("frequency"),
            round2(F.col("monetary")).alias("monetary"),
        )
    )


def rfm_scores(t: Tables, recent_is_high: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """rfm_metrics plus recency, frequency and monetary quintile scores (1-5).

    Quintiles follow SQL NTILE(5): people are numbered in order with ties
    broken by customer_unique_id, and the first N mod 5 buckets hold one extra
    person. By default recency orders dates descending with null dates first,
    so the most recent buyers score 1 (the established scoring, kept so segments
    stay comparable over time);
    ``recent_is_high=True`` orders ascending with nulls last instead.
    """
    orders = {
        "recency_score": SortKey("last_purchase_date", descending=not recent_is_high, nulls_first=not recent_is_high),
        "frequency_score": SortKey("frequency"),
        "monetary_score": SortKey("monetary"),
    }
    # Stored once, because the ranking reads the metrics several times.
    return ntiles(stored(rfm_metrics(t), "rfm-metrics"), orders, "customer_unique_id", 5, rows_per_bucket)


def segment_of(r, f, m):
    """The segment rules, first match wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(SEGMENT_ORDER[0]))
        .when((r >= 3) & (f >= 3) & (m >= 3), F.lit(SEGMENT_ORDER[1]))
        .when((r >= 4) & (f <= 2), F.lit(SEGMENT_ORDER[2]))
        .when((r <= 2) & (f >= 3) & (m >= 3), F.lit(SEGMENT_ORDER[3]))
        .when((r <= 2) & (f <= 2) & (m <= 2), F.lit(SEGMENT_ORDER[4]))
        .otherwise(F.lit(SEGMENT_ORDER[5]))
    )


def rfm_segment_table(t: Tables, recent_is_high: bool = False, **ranking) -> DataFrame:
    """Scored people with total score and segment, in no particular order."""
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return rfm_scores(t, recent_is_high, **ranking).select(
        "*",
        (r + f + m).cast("int").alias("rfm_total_score"),
        segment_of(r, f, m).alias("customer_segment"),
    )


def rfm_segments(t: Tables, recent_is_high: bool = False, **ranking) -> DataFrame:
    """Every scored person with total score and segment, sorted by monetary descending."""
    return rfm_segment_table(t, recent_is_high, **ranking).orderBy(
        F.col("monetary").desc(), F.col("customer_unique_id").asc()
    )


def segment_kpis_of(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("monetary").alias("revenue"),
            F.count("monetary").alias("monetary_values"),
            exact_sum(F.col("frequency"), integral=True).alias("frequency_sum"),
            F.count("frequency").alias("frequency_values"),
            exact_sum(F.col("rfm_total_score"), integral=True).alias("score_sum"),
            F.count("rfm_total_score").alias("score_values"),
        )
        .select(
            "customer_segment",
            F.col("customer_count").cast("bigint").alias("customer_count"),
            round2(F.col("revenue")).alias("total_revenue"),
            round2(ratio(F.col("revenue"), F.col("monetary_values"))).alias("average_customer_value"),
            round2(ratio(F.col("frequency_sum"), F.col("frequency_values"))).alias(
                "average_purchase_frequency"
            ),
            round2(ratio(F.col("score_sum"), F.col("score_values"))).alias("average_rfm_score"),
        )
    )


def segment_kpis(t: Tables, **ranking) -> DataFrame:
    """Per segment: people, revenue, mean value, mean frequency and mean total score."""
    return segment_kpis_of(rfm_segment_table(t, **ranking)).orderBy(
        F.col("total_revenue").desc(), F.col("customer_segment").asc()
    )


def rule_rank(col):
    """Position of a segment name in rule order (1 = Champions)."""
    return F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]), col)


def segment_performance(t: Tables, segment: str | None = None, **ranking) -> DataFrame:
    """segment_kpis, optionally for one segment, in rule order.

    Scores always cover the whole population; no other dashboard filter applies.
    """
    kpis = segment_kpis_of(rfm_segment_table(t, **ranking))
    if segment is not None and segment != "All":
        kpis = kpis.where(F.col("customer_segment") == F.lit(segment))
    return kpis.orderBy(rule_rank(F.col("customer_segment")), F.col("customer_segment"))


def top_segment_share(t: Tables, segment: str | None = None, **ranking) -> DataFrame:
    """The highest-revenue segment and its unrounded percentage of all segment revenue."""
    kpis = segment_kpis_of(rfm_segment_table(t, **ranking))
    if segment is not None and segment != "All":
        kpis = kpis.where(F.col("customer_segment") == F.lit(segment))
    return top_segment_share_of(kpis)


def top_segment_share_of(kpis: DataFrame) -> DataFrame:
    summary = kpis.agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("total_revenue").alias("all_revenue"),
        F.min_by(
            F.struct("customer_segment", "total_revenue"),
            F.struct((-F.col("total_revenue")).alias("r"), F.col("customer_segment").alias("s")),
        ).alias("top"),
    )
    return summary.where(F.col("segments") > 0).select(
        F.col("top.customer_segment").alias("customer_segment"),
        F.coalesce(
            F.try_divide(F.col("top.total_revenue") * F.lit(100), F.col("all_revenue")).cast("double"),
            F.lit(0.0),
        ).alias("share"),
    )


def segment_migration(t: Tables, first: str, second: str, **ranking) -> DataFrame:
    """How many people moved from one segment to another between two dates, and what they spent in between.

    Each date's segments are those that ``rfm_segments`` would give if only orders bought up to that day
    existed, so people are scored against everyone known then. People not scored at the first date come from 'New'.
    """

    def people(day: str) -> DataFrame:
        known = t.with_tables(orders=orders_in_dates(t.orders, end=day))
        return rfm_segment_table(known, **ranking).select("customer_unique_id", "customer_segment", "monetary")

    before = people(first).select("customer_unique_id", F.col("customer_segment").alias("was"), F.col("monetary").alias("spent"))
    return (
        people(second)
        .join(before, "customer_unique_id", "left")
        .groupBy(F.coalesce("was", F.lit("New")).alias("from_segment"), F.col("customer_segment").alias("to_segment"))
        .agg(F.count("*").alias("people"), F.sum(F.col("monetary") - F.coalesce("spent", F.lit(0))).alias("added"))
        .select("from_segment", "to_segment", "people", money(F.col("added")).alias("added_revenue"))
        .orderBy(rule_rank(F.col("from_segment")), rule_rank(F.col("to_segment")))
    )


def cohort_retention(t: Tables) -> DataFrame:
    """Monthly cohorts of people by first delivered purchase, and who buys again later.

    Over delivered orders with a purchase time and a person: a person's cohort
    is the month of their first purchase; for every later month k (0 = the
    cohort month) active_customers counts the cohort's people with an order in
    that month, and retention_rate is 100 x active / cohort size, rounded half
    up. Person-months are reduced first, so a person with very many orders is
    one row per month.
    """
    orders = t.orders.where(
        (F.col("order_status") == F.lit(DELIVERED)) & F.col("order_purchase_timestamp").isNotNull()
    ).select("customer_id", F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("month"))
    people = t.customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    active = orders.join(people, "customer_id", "inner").select("customer_unique_id", "month").distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    offsets = active.join(cohorts, "customer_unique_id", "inner").select(
        "cohort_month",
        (F.months_between(F.col("month"), F.col("cohort_month")).cast("int")).alias("month_offset"),
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return (
        counts.join(sizes, "cohort_month", "inner")
        .select(
            "cohort_month",
            "month_offset",
            F.col("cohort_size").cast("bigint"),
            F.col("active_customers").cast("bigint"),
            round2(ratio(F.col("active_customers").cast(INTEGRAL) * F.lit(100), F.col("cohort_size"))).alias(
                "retention_rate"
            ),
        )
        .orderBy("cohort_month", "month_offset")
    )
