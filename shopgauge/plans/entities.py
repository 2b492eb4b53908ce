"""Entity search and set-based drill-down.

An interactive page looks up one id at a time; here every drill-down is a set
operation. ``keys`` is an optional DataFrame of ids, applied as a semi join
(omitting it computes every entity), so a search result can flow into any
drill-down without collecting anything in between.

"Newest" and "best" rows per group are picked with ``min`` over an ordering
struct, which aggregates partially on every task and so stays cheap even for
a person or seller with a very large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.numeric import round2
from shopgauge.functions.text import brl_money_text, title_case
from shopgauge.model import Tables
from shopgauge.operators.skew import hot_keys, salted_join
from shopgauge.plans.customers import payment_stats, review_stats, rfm_segment_table

EPOCH_TEXT = "1970-01-01 00:00:00"

# Search branches in their display order.
SEARCH_BRANCHES = ("Customer", "Customer ID", "Order", "Product", "Seller")


def sorted_distinct_text(column: str) -> Column:
    """Aggregate: distinct non-null values sorted ascending and joined by ', '; null if none."""
    return F.expr(f"listagg(DISTINCT {column}, ', ') WITHIN GROUP (ORDER BY {column})")


def _restrict(df: DataFrame, keys: DataFrame | None, columns: list[str]) -> DataFrame:
    if keys is None:
        return df
    return df.join(keys.select(*columns).distinct(), columns, "left_semi")


def newest_first(ts: Column, order_id: Column) -> Column:
    """Ordering struct whose minimum is the newest purchase (nulls last), ties by order_id."""
    return F.struct(
        ts.isNull().alias("no_time"),
        F.timestamp_diff("MICROSECOND", ts, F.lit(EPOCH_TEXT).cast("timestamp_ntz")).alias("age"),
        order_id.alias("order_id"),
    )


def entity_search(t: Tables, term: str, n: int = 50) -> DataFrame:
    """Case-insensitive '%term%' match over five id branches, distinct, first ``n``.

    The term is trimmed; a blank term gives no rows. '%' and '_' in the term
    act as wildcards. Branches: Customer (person id), Customer ID (record id),
    Order (orders with a customer record), Product (once per order with a
    customer record) and Seller.
    """
    cleaned = (term or "").strip()
    schema = "matched_type string, matched_id string, customer_unique_id string, order_id string, product_id string, seller_id string"
    spark = t.customers.sparkSession
    if not cleaned:
        return spark.createDataFrame([], schema)
    pattern = "%" + cleaned.replace("\\", "\\\\") + "%"
    null = F.lit(None).cast("string")
    records = t.customers.select("customer_id", "customer_unique_id")
    people = records.where(F.col("customer_unique_id").ilike(pattern)).select(
        F.lit("Customer").alias("matched_type"),
        F.col("customer_unique_id").alias("matched_id"),
        F.col("customer_unique_id"),
        null.alias("order_id"),
        null.alias("product_id"),
        null.alias("seller_id"),
    )
    record_hits = records.where(F.col("customer_id").ilike(pattern)).select(
        F.lit("Customer ID").alias("matched_type"),
        F.col("customer_id").alias("matched_id"),
        F.col("customer_unique_id"),
        null.alias("order_id"),
        null.alias("product_id"),
        null.alias("seller_id"),
    )
    order_hits = (
        t.orders.where(F.col("order_id").ilike(pattern))
        .select("order_id", "customer_id")
        .join(records, "customer_id", "inner")
        .select(
            F.lit("Order").alias("matched_type"),
            F.col("order_id").alias("matched_id"),
            F.col("customer_unique_id"),
            F.col("order_id"),
            null.alias("product_id"),
            null.alias("seller_id"),
        )
    )
    product_hits = (
        t.order_items.where(F.col("product_id").ilike(pattern))
        .select("order_id", "product_id")
        .join(t.orders.select("order_id", "customer_id"), "order_id", "inner")
        .join(records, "customer_id", "inner")
        .select(
            F.lit("Product").alias("matched_type"),
            F.col("product_id").alias("matched_id"),
            F.col("customer_unique_id"),
            F.col("order_id"),
            F.col("product_id"),
            null.alias("seller_id"),
        )
    )
    seller_hits = t.sellers.where(F.col("seller_id").ilike(pattern)).select(
        F.lit("Seller").alias("matched_type"),
        F.col("seller_id").alias("matched_id"),
        null.alias("customer_unique_id"),
        null.alias("order_id"),
        null.alias("product_id"),
        F.col("seller_id"),
    )
    branch_rank = F.array_position(F.array(*[F.lit(b) for b in SEARCH_BRANCHES]), F.col("matched_type"))
    return (
        people.unionByName(record_hits)
        .unionByName(order_hits)
        .unionByName(product_hits)
        .unionByName(seller_hits)
        .distinct()
        .orderBy(
            branch_rank,
            F.col("matched_id").asc(),
            F.col("order_id").asc_nulls_last(),
            F.col("customer_unique_id").asc_nulls_last(),
        )
        .limit(n)
    )


def _item_value(items: DataFrame) -> Column:
    # price + freight: an item with a null freight adds nothing, as in SQL.
    return F.col("price") + F.col("freight_value")


def seller_profile(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Per seller over all statuses: location, orders, products, customer records and GMV.

    unique_customers counts customer records, not people. Sellers without
    sales get zeros.
    """
    sellers = _restrict(t.sellers, keys, ["seller_id"])
    items = _restrict(t.order_items, keys, ["seller_id"]).select(
        "seller_id", "order_id", "product_id", _item_value(t.order_items).alias("value")
    )
    # Items shrink to one row for each order and product of a seller before values are counted.
    products = (
        items.select("seller_id", "product_id").distinct().groupBy("seller_id").agg(F.count("product_id").alias("unique_products"))
    )
    sales = (
        items.groupBy("seller_id", "order_id")
        .agg(F.sum("value").alias("value"))
        .join(t.orders.select("order_id", "customer_id"), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("value").alias("gmv"),
        )
    )
    return sellers.join(sales, "seller_id", "left").join(products, "seller_id", "left").select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("unique_products"), F.lit(0)).cast("bigint").alias("unique_products"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce(round2(F.col("gmv")), F.lit(0).cast("decimal(18,2)")).alias("seller_gmv"),
    )


def seller_order_rows(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """The rows of ``seller_orders`` in no particular order, with their purchase time."""
    items = _restrict(t.order_items, keys, ["seller_id"])
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count_distinct("order_item_id").alias("items"),
        F.sum(_item_value(items)).alias("value"),
    )
    # A seller with a large share of the orders is split over several tasks.
    known = salted_join(per_order, t.sellers.select("seller_id"), ["seller_id"], hot=hot_keys(items, ["seller_id"]))
    return (
        known.join(
            t.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp"), "order_id", "inner"
        )
        .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
        .select(
            "seller_id",
            "order_id",
            "customer_unique_id",
            F.col("order_purchase_timestamp").cast("date").alias("order_date"),
            "order_status",
            F.col("items").cast("bigint").alias("items"),
            F.coalesce(round2(F.col("value")), F.lit(0).cast("decimal(18,2)")).alias("seller_order_value"),
            "order_purchase_timestamp",
        )
    )


def seller_orders(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Each seller's orders (any status) with buyer, date, status, item count and value.

    Newest purchase first per seller (nulls last), ties by order_id.
    """
    newest = F.col("order_purchase_timestamp").desc_nulls_last()
    return seller_order_rows(t, keys).orderBy("seller_id", newest, "order_id").drop("order_purchase_timestamp")


def representative_records(customers: DataFrame) -> DataFrame:
    """Per person, the customer record with the smallest customer_id."""
    first = customers.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.min(F.struct("customer_id", "customer_city", "customer_state")).alias("r")
    )
    return first.select("customer_unique_id", "r.customer_id", "r.customer_city", "r.customer_state")


def customer_profile(t: Tables, keys: DataFrame | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Each scored person's RFM row with one representative customer record.

    Keys apply after scoring, so scores always use the whole population.
    """
    seg = segments if segments is not None else rfm_segment_table(t)
    seg = _restrict(seg, keys, ["customer_unique_id"])
    records = _restrict(t.customers, keys, ["customer_unique_id"])
    return seg.join(representative_records(records), "customer_unique_id", "inner").select(
        "customer_unique_id",
        "customer_id",
        "customer_city",
        "customer_state",
        "customer_segment",
        "monetary",
        "frequency",
        "rfm_total_score",
        "last_purchase_date",
        "recency_score",
        "frequency_score",
        "monetary_score",
    )


def customer_card(t: Tables, keys: DataFrame | None = None, segments: DataFrame | None = None) -> DataFrame:
    """customer_profile formatted for export: title-case city, money text and an RFM label."""
    p = customer_profile(t, keys, segments)
    return p.select(
        "customer_unique_id",
        "customer_id",
        title_case(F.col("customer_city")).alias("city"),
        F.col("customer_state").alias("state"),
        F.col("customer_segment").alias("segment"),
        brl_money_text(F.col("monetary")).alias("total_spend"),
        F.col("frequency").alias("orders"),
        F.format_string(
            "%d (%d/%d/%d)", "rfm_total_score", "recency_score", "frequency_score", "monetary_score"
        ).alias("rfm"),
    )


def order_history_rows(t: Tables, keys: DataFrame | None) -> DataFrame:
    records = _restrict(t.customers.select("customer_id", "customer_unique_id"), keys, ["customer_unique_id"])
    placed = t.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp").join(
        records, "customer_id", "inner"
    )
    order_keys = None if keys is None else placed.select("order_id")
    pay = _restrict(t.payments, order_keys, ["order_id"]).groupBy("order_id").agg(
        F.sum("payment_value").alias("pay_sum"),
        F.count(F.lit(1)).alias("pay_rows"),
        sorted_distinct_text("payment_type").alias("payment_types"),
    )
    rev = review_stats(_restrict(t.reviews, order_keys, ["order_id"]))
    weight = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    return (
        placed.join(pay, "order_id", "left")
        .join(rev, "order_id", "left")
        .select(
            "customer_unique_id",
            "order_id",
            "order_purchase_timestamp",
            F.col("order_purchase_timestamp").cast("date").alias("order_date"),
            "order_status",
            # Payments pair up with the order's reviews, so each counts once per review.
            F.coalesce(F.col("pay_sum") * weight, F.lit(0)).cast("decimal(18,2)").alias("payment_value"),
            F.col("payment_types").alias("payment_type"),
            F.col("best_score").alias("review_score"),
        )
    )


def order_history(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """A person's orders of every status: payment total, payment types and best score.

    Newest purchase first per person (nulls last), ties by order_id.
    """
    return (
        order_history_rows(t, keys)
        .orderBy(
            F.col("customer_unique_id").asc_nulls_last(),
            F.col("order_purchase_timestamp").desc_nulls_last(),
            F.col("order_id"),
        )
        .drop("order_purchase_timestamp")
    )


def customer_spend_series(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """One point per order for a spending chart, oldest first (not cumulative)."""
    return (
        order_history_rows(t, keys)
        .orderBy(F.col("customer_unique_id").asc_nulls_last(), F.col("order_date").asc_nulls_last(), F.col("order_id"))
        .select("customer_unique_id", "order_id", "order_date", "payment_value")
    )


def payment_summary_by_order(payments: DataFrame) -> DataFrame:
    """Per paid order: distinct types joined by ', ', largest installment count, payment total."""
    return payments.groupBy("order_id").agg(
        sorted_distinct_text("payment_type").alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
        F.sum("payment_value").cast("decimal(18,2)").alias("payment_value"),
    )


def order_payment_summary(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Per order (any status): payment types, largest installment count and payment total.

    An order without payments has one row with the three values null.
    """
    orders = _restrict(t.orders.select("order_id"), keys, ["order_id"])
    pay = payment_summary_by_order(_restrict(t.payments, keys, ["order_id"]))
    return orders.join(pay, "order_id", "left").select(
        "order_id", "payment_type", "payment_installments", "payment_value"
    )


def order_best_review(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Per reviewed order, the highest-scored review (null scores last, ties by review_id)."""
    reviews = _restrict(t.reviews, keys, ["order_id"])
    best = reviews.groupBy("order_id").agg(
        F.min(
            F.struct(
                F.col("review_score").isNull().alias("no_score"),
                (-F.col("review_score")).alias("neg_score"),
                F.col("review_id"),
                F.col("review_comment_title"),
                F.col("review_comment_message"),
                F.col("review_score"),
            )
        ).alias("b")
    )
    return best.select(
        "order_id",
        "b.review_id",
        "b.review_score",
        "b.review_comment_title",
        "b.review_comment_message",
    )


def order_header(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Per order: purchase date, title-case status, payment total (or 0) and item count."""
    orders = _restrict(t.orders, keys, ["order_id"])
    pay = payment_stats(_restrict(t.payments, keys, ["order_id"])).select("order_id", "pay_sum")
    items = _restrict(t.order_items, keys, ["order_id"]).groupBy("order_id").agg(F.count_distinct("order_item_id").alias("item_count"))
    return (
        orders.join(pay, "order_id", "left")
        .join(items, "order_id", "left")
        .select(
            "order_id",
            F.col("order_purchase_timestamp").cast("date").alias("order_date"),
            title_case(F.col("order_status")).alias("order_status"),
            F.coalesce(F.col("pay_sum"), F.lit(0)).cast("decimal(18,2)").alias("order_value"),
            F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        )
    )


def english_categories(t: Tables) -> DataFrame:
    """Per product id, its English category or 'Unknown' (smallest when stored twice)."""
    return (
        t.products.select("product_id", "product_category_name")
        .join(t.translation, "product_category_name", "left")
        .groupBy("product_id")
        .agg(F.min(F.coalesce(F.col("product_category_name_english"), F.lit("Unknown"))).alias("category"))
    )


def order_products(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Per order item: product, English category (else 'Unknown'), price, freight and seller."""
    items = _restrict(t.order_items, keys, ["order_id"])
    first = items.groupBy("order_id", "order_item_id").agg(
        F.min(F.struct("product_id", "price", "freight_value", "seller_id")).alias("i")
    )
    # A very popular product would put all its items on one task; salt it.
    hot = hot_keys(items, ["product_id"])
    return (
        salted_join(first.select("order_id", "order_item_id", "i.*"), english_categories(t), ["product_id"], "left", hot=hot)
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
            "price",
            "freight_value",
            "seller_id",
        )
    )


def order_sellers(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """The distinct sellers of each order with their city and state (null if unknown)."""
    items = _restrict(t.order_items, keys, ["order_id"]).select("order_id", "seller_id")
    sellers = t.sellers.select("seller_id", "seller_city", "seller_state")
    return salted_join(items.distinct(), sellers, ["seller_id"], "left", hot=hot_keys(items, ["seller_id"])).select(
        "order_id", "seller_id", "seller_city", "seller_state"
    )


TIMELINE_STAGES = (
    ("Purchased", "order_purchase_timestamp"),
    ("Approved", "order_approved_at"),
    ("Carrier", "order_delivered_carrier_date"),
    ("Delivered", "order_delivered_customer_date"),
    ("Estimated", "order_estimated_delivery_date"),
)


def order_timeline(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Each order's non-null milestones as (stage, moment) rows, in stage order."""
    orders = _restrict(t.orders, keys, ["order_id"])
    stages = F.array(
        *[F.struct(F.lit(i).alias("rank"), F.lit(name).alias("stage"), F.col(col).alias("moment"))
          for i, (name, col) in enumerate(TIMELINE_STAGES)]
    )
    return (
        orders.select("order_id", F.inline(stages))
        .where(F.col("moment").isNotNull())
        .orderBy("order_id", "rank")
        .select("order_id", "stage", "moment")
    )


def order_detail(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Full detail per order: one row per item, or one with null item fields if none.

    Keys are (customer_unique_id, order_id) pairs; the order must belong to a
    record of that person. A product stored twice matches twice.
    """
    records = t.customers.select("customer_id", "customer_unique_id")
    orders = t.orders.join(records, "customer_id", "inner")
    orders = _restrict(orders, keys, ["customer_unique_id", "order_id"])
    order_keys = None if keys is None else keys.select("order_id")
    items = _restrict(t.order_items, order_keys, ["order_id"]).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
    )
    products = t.products.select("product_id", "product_category_name").join(
        t.translation, "product_category_name", "left"
    )
    sellers = t.sellers.select("seller_id", "seller_city", "seller_state")
    pay = payment_summary_by_order(_restrict(t.payments, order_keys, ["order_id"]))
    best = order_best_review(t, order_keys)
    lines = orders.join(items, "order_id", "left")
    # Items of a very popular product or seller are spread over several tasks;
    # hot keys are counted on the item rows, which bound the joined rows per key.
    hot_products = hot_keys(items, ["product_id"])
    hot_sellers = hot_keys(items, ["seller_id"])
    lines = salted_join(lines, products, ["product_id"], "left", hot=hot_products)
    lines = salted_join(lines, sellers, ["seller_id"], "left", hot=hot_sellers)
    return (
        lines.join(pay, "order_id", "left")
        .join(best, "order_id", "left")
        .orderBy(F.col("customer_unique_id").asc_nulls_last(), "order_id", F.col("order_item_id").asc_nulls_last())
        .select(
            "customer_unique_id",
            "order_id",
            "order_purchase_timestamp",
            "order_status",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
            "product_category_name",
            "product_category_name_english",
            "seller_city",
            "seller_state",
            "payment_type",
            "payment_installments",
            "payment_value",
            "review_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
        )
    )


def resolve_entity(t: Tables, matches: DataFrame) -> DataFrame:
    """The default drill-down person and order for each search match.

    Order and Product matches keep their person and order. A Seller goes to
    its newest order among its items whose order has a customer record, and
    that order's person. Customer and Customer ID matches go to the person's
    newest order. Newest: latest purchase time, nulls last, ties by order_id.
    Only the matched people's and sellers' orders are read.
    """
    records = t.customers.select("customer_id", "customer_unique_id")
    placed = t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(records, "customer_id", "inner")
    m = matches.select("matched_type", "matched_id", "customer_unique_id", "order_id", "seller_id")
    people = m.where(F.col("matched_type").isin("Customer", "Customer ID")).select("customer_unique_id")
    sellers = m.where(F.col("matched_type") == "Seller").select("seller_id")
    person_newest = (
        placed.join(people.distinct(), "customer_unique_id", "left_semi")
        .groupBy("customer_unique_id")
        .agg(F.min(newest_first(F.col("order_purchase_timestamp"), F.col("order_id"))).alias("n"))
        .select("customer_unique_id", F.col("n.order_id").alias("person_order"))
    )
    seller_newest = (
        t.order_items.select("seller_id", "order_id")
        .join(sellers.distinct(), "seller_id", "left_semi")
        .join(placed, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.min(
                F.struct(
                    newest_first(F.col("order_purchase_timestamp"), F.col("order_id")).alias("k"),
                    F.col("customer_unique_id"),
                )
            ).alias("n")
        )
        .select(
            "seller_id",
            F.col("n.k.order_id").alias("seller_order"),
            F.col("n.customer_unique_id").alias("seller_person"),
        )
    )
    joined = m.join(person_newest, "customer_unique_id", "left").join(seller_newest, "seller_id", "left")
    kind = F.col("matched_type")
    return joined.select(
        "matched_type",
        "matched_id",
        F.when(kind == "Seller", F.col("seller_person")).otherwise(F.col("customer_unique_id")).alias(
            "customer_unique_id"
        ),
        F.when(kind.isin("Order", "Product"), F.col("order_id"))
        .when(kind == "Seller", F.col("seller_order"))
        .otherwise(F.col("person_order"))
        .alias("order_id"),
    )
