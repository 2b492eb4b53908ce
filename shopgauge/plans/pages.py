"""Whole pages as one long table each: the dashboard for a filter, and all that a search opens.

Both reduce the large tables once and build every part of the page from what is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgauge.model import OrderFilter, Tables
from shopgauge.operators.ranking import SortKey, positions
from shopgauge.plans import customers as C
from shopgauge.plans import entities as E
from shopgauge.plans import reports as R
from shopgauge.plans.filters import scoped_orders
from shopgauge.session import stored


def _panel(name: str, rows: DataFrame, order: Sequence[Column], limit: int | None = None) -> DataFrame:
    """One row for each row and numeric column of a panel, which has at most a row for each state, month or category."""
    placed = rows.withColumn("_position", F.row_number().over(Window.orderBy(*order)))
    if limit is not None:
        placed = placed.where(F.col("_position") <= limit)
    fields = rows.schema.fields
    label = next((F.col(f.name).cast("string") for f in fields if not isinstance(f.dataType, T.NumericType)), F.lit(None).cast("string"))
    cells = [F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast("double").alias("value")) for f in fields if isinstance(f.dataType, T.NumericType)]
    return placed.select(F.lit(name).alias("panel"), F.col("_position").alias("position"), label.alias("label"), F.inline(F.array(*cells)))


def dashboard_panels(t: Tables, f: OrderFilter | None = None) -> DataFrame:
    """Every figure, chart and table of the dashboard for one filter: panel, position, label, measure and value.

    The filtered orders are stored once with their payment and review totals, and each breakdown once;
    sixteen panels follow from these. The segment panels heed only the segment filter. Needs a checkpoint folder.
    """
    f = f or OrderFilter()
    segments = C.rfm_segment_table(t).checkpoint()
    kpis = C.segment_kpis_of(segments)
    if f.active_segment is not None:
        kpis = kpis.where(F.col("customer_segment") == f.active_segment)
    orders = (
        scoped_orders(t, f, segments)
        .join(C.payment_stats(t.payments), "order_id", "left")
        .join(C.review_stats(t.reviews), "order_id", "left")
        .checkpoint()
    )
    paid, delivered = orders.where("pay_rows > 0"), R.delivered_rows_of(orders)
    scope = t.with_tables(orders=orders.select(*t.orders.columns))
    kpis, states, categories, payments, delivery = (
        rows.checkpoint()
        for rows in (
            kpis,
            R.state_revenue_of(paid),
            R.category_performance(scope),
            R.payment_methods_of(t.payments.join(orders.select("order_id"), "order_id", "left_semi")),
            R.delivery_by_state_of(delivered),
        )
    )
    one, by_revenue = [F.lit(1)], F.desc("revenue")
    top = categories.orderBy(by_revenue, "category").limit(10)
    slowest, fastest = F.desc_nulls_last("average_delivery_days"), F.asc_nulls_first("average_delivery_days")
    return reduce(
        DataFrame.unionByName,
        [
            _panel("executive_kpis", R.executive_kpis_of(paid), one),
            _panel("segment_performance", kpis, [C.rule_rank(F.col("customer_segment"))]),
            _panel("top_segment_share", C.top_segment_share_of(kpis), one),
            _panel("monthly_revenue", R.monthly_revenue_of(paid), [F.col("month")]),
            _panel("state_revenue", states, [by_revenue, F.col("state")]),
            _panel("top_states", states, [by_revenue, F.col("state")], 15),
            _panel("category_performance", categories, [by_revenue, F.col("category")]),
            _panel("category_totals", R.category_totals_of(categories), one),
            _panel("payment_shares", R.payment_shares_of(payments), [F.desc("total_value"), F.col("payment_type")]),
            _panel("payment_totals", R.payment_totals_of(payments), one),
            _panel("delivery_kpis", R.delivery_kpis_of(delivered), one),
            _panel("delivery_by_state", delivery, [slowest, F.col("state")]),
            _panel("top_categories_revenue", top, [by_revenue, F.col("category")]),
            _panel("top_categories_items", top, [F.desc("items_sold"), F.col("category")]),
            _panel("delivery_rankings_speed", delivery, [fastest, F.col("state")], 15),
            _panel("delivery_rankings_late", delivery, [F.desc("late_delivery_rate"), F.col("state")], 15),
        ],
    )


def _cells(section: str, entity: str, rows: DataFrame, position: Column) -> DataFrame:
    """One row for each row and column with a value."""
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in rows.columns]
    placed = rows.select(F.lit(section).alias("section"), F.col(entity).alias("entity_id"), position.cast("int").alias("position"), F.array(*fields).alias("fields"))
    return placed.select("section", "entity_id", "position", F.inline("fields")).where(F.col("value").isNotNull())


def _section(section: str, entity: str, rows: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """A section whose entities have few rows each: one, or those of an order."""
    place = F.row_number().over(Window.partitionBy(entity).orderBy(*order)) if order else F.lit(1)
    return _cells(section, entity, rows.withColumn("_place", place), F.col("_place")).where("field != '_place'")


def _newest_first(section: str, entity: str, rows: DataFrame) -> DataFrame:
    """A section that lists orders. One entity may have very many, so they are ranked in ranges."""
    keys = [SortKey("order_purchase_timestamp", descending=True), SortKey("order_id")]
    ranked = positions(rows, keys, "_place", partition_by=[entity])
    return _cells(section, entity, ranked, F.col("_place") + 1).where(~F.col("field").isin("_place", "order_purchase_timestamp"))


def search_pages(t: Tables, term: str, n: int = 50) -> DataFrame:
    """Every page that a search opens, cell by cell: section, entity_id, position, field and value as text.

    Matched sellers show their profile and orders; the people that matches lead to, their profile and
    history; their orders, all details. position is a row's place within its entity. The orders that
    people's pages need are picked out of each table once. Needs a checkpoint folder.
    """
    matches = stored(E.entity_search(t, term, n), "matches")
    targets = stored(E.resolve_entity(t, matches), "targets")
    sellers = matches.where("matched_type = 'Seller'").select("seller_id").distinct()
    people = targets.where("customer_unique_id is not null").select("customer_unique_id").distinct()
    orders = targets.where("order_id is not null").select("order_id").distinct()
    records = t.customers.join(people, "customer_unique_id", "left_semi").select("customer_id")
    shown = stored(t.orders.join(records, "customer_id", "left_semi").select("order_id").union(orders).distinct(), "shown-orders")
    tables = {name: stored(getattr(t, name).join(shown, "order_id", "left_semi"), f"shown-{name}") for name in ("orders", "order_items", "payments", "reviews")}
    page = t.with_tables(**tables)
    stages = F.array_position(F.array(*[F.lit(stage) for stage, _ in E.TIMELINE_STAGES]), F.col("stage"))
    timeline = E.order_timeline(page, orders)
    return reduce(
        DataFrame.unionByName,
        [
            _section("seller_profile", "seller_id", E.seller_profile(t, sellers)),
            _newest_first("seller_orders", "seller_id", E.seller_order_rows(t, sellers)),
            _section("customer_profile", "customer_unique_id", E.customer_profile(t, people)),
            _newest_first("order_history", "customer_unique_id", E.order_history_rows(page, people)),
            _section("order_header", "order_id", E.order_header(page, orders)),
            _section("order_products", "order_id", E.order_products(page, orders), ["order_item_id"]),
            _section("order_sellers", "order_id", E.order_sellers(page, orders), ["seller_id"]),
            _section("order_payment_summary", "order_id", E.order_payment_summary(page, orders)),
            _section("order_best_review", "order_id", E.order_best_review(page, orders)),
            _section("order_timeline", "order_id", timeline, [stages]),
        ],
    )


def busiest_seller(t: Tables) -> str | None:
    """The seller with most items; of several, that with the smallest id."""
    row = t.order_items.groupBy("seller_id").count().orderBy(F.desc("count"), "seller_id").first()
    return row and row["seller_id"]
