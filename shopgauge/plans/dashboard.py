"""Whole-page jobs: one dashboard refresh, one search drill-down, exports and SQL views.

A dashboard refresh and an export find the filtered orders once, with their
payment and review totals, and store the few columns that reports need. Every
panel follows from these rows. The lifetime RFM table is computed once and shared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.model import OrderFilter, Tables
from shopgauge.plans import customers as C
from shopgauge.plans import entities as E
from shopgauge.plans import filters as FL
from shopgauge.plans import reports as R
from shopgauge.session import stored
from shopgauge.sources.csv_files import read_report_csv, write_report_csv


def _as_rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))


def _report_orders(t: Tables, f: OrderFilter | None, segments: DataFrame, reviews: bool = True) -> DataFrame:
    """The filtered orders with their payment and, if asked for, review totals, stored once. Needs a checkpoint folder."""
    orders = (
        FL.scoped_orders(t, f, segments)
        .select(
            "order_id",
            "customer_unique_id",
            "customer_state",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        .join(C.payment_stats(t.payments), "order_id", "left")
    )
    return stored(orders.join(C.review_stats(t.reviews), "order_id", "left") if reviews else orders, "report-orders")


def dashboard_panels(t: Tables, f: OrderFilter | None = None, with_copies: Tables | None = None) -> dict[str, DataFrame]:
    """Every panel of the dashboard for one filter, from one RFM table and one set of filtered orders.

    ``with_copies`` may give the same tables with exact copies of rows, which can't change the filter's
    choices and dates: these are then found without looking for copies.
    """
    segments = C.rfm_segment_table(t)
    f = f or OrderFilter()
    choices = with_copies or t
    orders = _report_orders(t, f, segments)
    paid, delivered, ids = orders.where("pay_rows > 0"), R.delivered_rows_of(orders), orders.select("order_id")
    categories = R.category_performance_of(R.item_categories_of(t, ids))
    return {
        "filter_options": FL.filter_options(choices),
        "order_date_bounds": FL.order_date_bounds(choices),
        "executive_kpis": R.executive_kpis_of(paid),
        "segment_performance": C.segment_kpis_of(segments)
        .where(F.lit(f.active_segment is None) | (F.col("customer_segment") == F.lit(f.active_segment or "")))
        .orderBy(C.rule_rank(F.col("customer_segment"))),
        "monthly_revenue": R.monthly_revenue_of(paid),
        "top_states": R.state_revenue_of(paid).limit(15),
        "category_performance": categories,
        "top_categories": categories.limit(10),
        "payment_shares": R.payment_shares_of(R.payment_methods_of(t.payments.join(ids, "order_id", "left_semi"))),
        "delivery_kpis": R.delivery_kpis_of(delivered),
        "delivery_by_state": R.delivery_by_state_of(delivered),
    }


def dashboard_refresh(t: Tables, f: OrderFilter | None = None, with_copies: Tables | None = None) -> DataFrame:
    """All dashboard panels for one filter as (panel, row) pairs, each row as JSON."""
    frames = [_as_rows(name, df) for name, df in dashboard_panels(t, f, with_copies).items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def search_drilldown(t: Tables, term: str, n: int = 50) -> DataFrame:
    """Search, resolve each match to its default person and order, and build their views.

    Returns (section, customer_unique_id, order_id, row); rows are JSON. Beside
    the matches, sections cover each person (profile, history), each order
    (header, products, sellers, timeline, detail) and each matched seller
    (profile, orders). The matched ids flow into the drill-downs as semi-join
    keys, never through the driver.
    """
    # At most n rows each: stored once, so that no section runs the search again.
    matches = stored(E.entity_search(t, term, n), "matches")
    targets = stored(E.resolve_entity(t, matches), "targets")
    sellers = matches.where(F.col("matched_type") == "Seller").select("seller_id")
    people = targets.where(F.col("customer_unique_id").isNotNull()).select("customer_unique_id").distinct()
    pairs = targets.where(F.col("order_id").isNotNull()).select("customer_unique_id", "order_id").distinct()
    profile = E.customer_profile(t, people)
    history = E.order_history(t, people)
    detail = E.order_detail(t, pairs)

    def section(name, df):
        ids = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in ("customer_unique_id", "order_id")]
        return df.select(F.lit(name).alias("section"), *ids, F.to_json(F.struct(*df.columns)).alias("row"))

    sections = {
        "match": targets,
        "profile": profile,
        "history": history,
        "order_header": E.order_header(t, pairs),
        "order_products": E.order_products(t, pairs),
        "order_sellers": E.order_sellers(t, pairs),
        "order_timeline": E.order_timeline(t, pairs),
        "order_detail": detail,
        "seller_profile": E.seller_profile(t, sellers),
        "seller_orders": E.seller_orders(t, sellers),
    }
    return reduce(DataFrame.unionByName, [section(name, df) for name, df in sections.items()])


def export_reports(t: Tables, target: str, f: OrderFilter | None = None) -> DataFrame:
    """Write six dashboard reports as headered UTF-8 CSV folders under ``target``.

    Returns (report, rows) with the data rows read back from each written folder.
    """
    spark = t.customers.sparkSession
    segments = C.rfm_segment_table(t)
    orders = _report_orders(t, f, segments, reviews=False)
    paid, ids = orders.where("pay_rows > 0"), orders.select("order_id")
    reports = {
        "segments": C.segment_kpis_of(segments).orderBy(C.rule_rank(F.col("customer_segment"))),
        "months": R.monthly_revenue_of(paid),
        "states": R.state_revenue_of(paid),
        "categories": R.category_performance_of(R.item_categories_of(t, ids)),
        "payments": R.payment_methods_of(t.payments.join(ids, "order_id", "left_semi")),
        "delivery": R.delivery_by_state_of(R.delivered_rows_of(orders)),
    }
    base = target.rstrip("/")
    for name, df in reports.items():
        write_report_csv(df, f"{base}/{name}")
    counts = [
        read_report_csv(spark, f"{base}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name in reports
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


CUSTOMER360_VIEW = "customer360_view"
CUSTOMER_RFM_VIEW = "customer_rfm_view"


def register_views(spark: SparkSession, t: Tables) -> DataFrame:
    """Create or replace the two customer views for SQL users; returns (view_name, rows)."""
    C.customer_summary(t).createOrReplaceTempView(CUSTOMER360_VIEW)
    C.rfm_segments(t).createOrReplaceTempView(CUSTOMER_RFM_VIEW)
    frames = [
        spark.table(v).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(v).alias("view_name"), "rows")
        for v in (CUSTOMER360_VIEW, CUSTOMER_RFM_VIEW)
    ]
    return frames[0].unionByName(frames[1])
