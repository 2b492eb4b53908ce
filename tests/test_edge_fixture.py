"""Hand-checked results on a tiny marketplace with every tricky case in it."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopgauge.model import OrderFilter
from shopgauge.operators import quality as Q
from shopgauge.plans import customers as C
from shopgauge.plans import entities as E
from shopgauge.plans import reports as R
from shopgauge.sources.tables import tables_from_raw
from tests.fixtures import raw_tables


@pytest.fixture(scope="module")
def t(spark):
    return tables_from_raw(raw_tables(spark))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customer_summary_keeps_fan_out(t):
    s = by_key(C.customer_summary(t), "customer_id")
    assert (s["c1"]["total_orders"], s["c1"]["total_revenue"], s["c1"]["average_order_value"]) == (1, D("200.00"), D("50.00"))
    assert s["c1"]["average_review_score"] == D("4.00")
    assert (s["c7"]["total_orders"], s["c7"]["total_revenue"], s["c7"]["last_purchase_date"]) == (0, D("0.00"), None)


def test_customer_summary_count_once(t):
    s = by_key(C.customer_summary(t, count_once=True), "customer_id")
    assert (s["c1"]["total_revenue"], s["c1"]["average_order_value"], s["c1"]["average_review_score"]) == (
        D("100.00"), D("50.00"), D("4.00"))


def test_rfm_segments_with_inverted_recency(t):
    s = by_key(C.rfm_segments(t), "customer_unique_id")
    got = {u: (r["recency_score"], r["frequency_score"], r["monetary_score"], r["customer_segment"]) for u, r in s.items()}
    assert got == {
        "u1": (5, 5, 5, "Champions"),
        "u2": (4, 1, 2, "Potential Loyalists"),
        "u3": (3, 2, 3, "Needs Attention"),
        "u4": (2, 3, 4, "At Risk"),
        "u5": (1, 4, 1, "Needs Attention"),
    }
    assert [r["customer_unique_id"] for r in C.rfm_segments(t).collect()] == ["u1", "u4", "u3", "u2", "u5"]


def test_recent_high_recency(t):
    s = by_key(C.rfm_segments(t, recent_is_high=True), "customer_unique_id")
    assert s["u5"]["recency_score"] == 5 and s["u1"]["recency_score"] == 1


def test_global_kpis(t):
    r = R.global_kpis(t).first()
    assert tuple(r) == (D("560.00"), 8, 6, D("70.00"), D("3.00"))


def test_executive_kpis_fan_out_and_count_once(t):
    assert tuple(R.executive_kpis(t).first()) == (D("620.00"), 6, 5, D("103.33"), D("3.40"))
    once = R.executive_kpis(t, count_once=True).first()
    assert once["total_revenue"] == D("520.00")
    assert once["total_revenue"] == R.monthly_revenue(t).agg(F.sum("revenue")).first()[0]
    assert once["total_revenue"] == R.payment_methods(t).agg(F.sum("total_value")).first()[0]


def test_monthly_revenue(t):
    got = [(r["month"].month, r["revenue"]) for r in R.monthly_revenue(t).collect()]
    assert got == [(1, D("300.00")), (2, D("50.00")), (3, D("70.00")), (4, D("90.00")), (5, D("10.00"))]


def test_category_performance_labels(t):
    got = {r["category"]: r["revenue"] for r in R.category_performance(t).collect()}
    assert got == {"sem_traducao": D("180.00"), "health_beauty": D("80.00"), "Unknown": D("45.00")}


def test_payment_filter_selects_orders_not_payments(t):
    got = {r["payment_type"]: r["total_value"] for r in R.payment_methods(t, OrderFilter(payment_type="voucher")).collect()}
    assert got == {"credit_card": D("80.00"), "voucher": D("20.00")}


def test_payment_shares_sum_to_100(t):
    rows = R.payment_shares(t).collect()
    assert abs(sum(r["revenue_share"] for r in rows) - 100) < 1e-9
    assert abs(sum(r["transaction_share"] for r in rows) - 100) < 1e-9


def test_delivery_kpis(t):
    assert tuple(R.delivery_kpis(t).first()) == (6, D("7.25"), D("33.33"), D("66.67"))


def test_delivery_kpis_empty_scope_is_zero(t):
    r = R.delivery_kpis(t, OrderFilter(state="none")).first()
    assert tuple(r) == (0, D("0.00"), D("0.00"), D("0.00"))


def test_seller_profile_counts_records(t):
    s = by_key(E.seller_profile(t), "seller_id")
    assert (s["s1"]["total_orders"], s["s1"]["unique_products"], s["s1"]["unique_customers"], s["s1"]["seller_gmv"]) == (
        2, 2, 2, D("300.00"))
    assert (s["s3"]["total_orders"], s["s3"]["seller_gmv"]) == (0, D("0.00"))


def test_history_and_payment_summary(t):
    h = {r["order_id"]: r for r in E.order_history(t).collect()}
    p = {r["order_id"]: r for r in E.order_payment_summary(t).collect()}
    assert (h["o1"]["payment_value"], h["o1"]["payment_type"]) == (D("200.00"), "credit_card, voucher")
    assert (p["o1"]["payment_value"], p["o1"]["payment_type"], p["o1"]["payment_installments"]) == (
        D("100.00"), "credit_card, voucher", 3)
    assert p["o8"]["payment_value"] is None and h["o8"]["payment_value"] == D("0.00")


def test_best_review_keeps_null_score(t):
    got = {r["order_id"]: r["review_id"] for r in E.order_best_review(t).collect()}
    assert got == {"o1": "r1", "o2": "r3", "o3": "r4"}


def test_keyed_drilldown_equals_filtered_full_result(t, spark):
    keys = spark.createDataFrame([("u1",), ("u4",)], "customer_unique_id string")
    full = E.order_history(t).where(F.col("customer_unique_id").isin("u1", "u4")).collect()
    assert E.order_history(t, keys).collect() == full


def test_customer_card_formatting(t):
    cards = by_key(E.customer_card(t), "customer_unique_id")
    assert cards["u1"]["total_spend"] == "R$300.00" and cards["u1"]["rfm"] == "15 (5/5/5)"
    assert cards["u4"]["city"] == "Mogi-Guacu" and cards["u2"]["city"] == "Santa Barbara D'Oeste"


def test_exact_median_imputation(t):
    report = by_key(Q.median_report(t.products), "column")
    assert report["product_weight_g"]["median"] == 152.5 and report["product_weight_g"]["filled"] == 1
    assert report["product_photos_qty"]["median"] is None and report["product_photos_qty"]["filled"] == 3


def test_search_wildcards_and_blank(t):
    assert E.entity_search(t, "   ").count() == 0
    got = [(r["matched_type"], r["matched_id"]) for r in E.entity_search(t, " O_ ").collect()]
    # '_' matches any one character, so every two-character order id matches, in id order.
    assert got == [("Order", f"o{i}") for i in range(1, 9)]
    assert ("Customer", "u1") in [(r["matched_type"], r["matched_id"]) for r in E.entity_search(t, "U%").collect()]


def test_resolve_entity_targets(t):
    matches = E.entity_search(t, "1")
    got = {(r["matched_type"], r["matched_id"]): (r["customer_unique_id"], r["order_id"]) for r in
           E.resolve_entity(t, matches).collect()}
    assert got[("Seller", "s1")] == ("u1", "o2")
    assert got[("Customer", "u1")] == ("u1", "o2")
    assert got[("Customer ID", "c1")] == ("u1", "o2")
    assert got[("Order", "o1")] == ("u1", "o1")


def test_items_ranking_stays_inside_revenue_top(t):
    top_revenue = {r["category"] for r in R.top_categories(t, n=2).collect()}
    by_items = R.top_categories(t, by="items", n=2).collect()
    assert {r["category"] for r in by_items} == top_revenue
    assert [r["items_sold"] for r in by_items] == sorted((r["items_sold"] for r in by_items), reverse=True)


def test_segment_panel_ignores_other_filters(t):
    from shopgauge.plans.customers import segment_performance

    rows = segment_performance(t).collect()
    assert [r["customer_segment"] for r in rows] == ["Champions", "Potential Loyalists", "At Risk", "Needs Attention"]
    assert sum(r["customer_count"] for r in rows) == 5
    assert [r["customer_segment"] for r in segment_performance(t, "At Risk").collect()] == ["At Risk"]


def test_state_filter_is_exact_text(t):
    assert R.state_revenue(t, OrderFilter(state="sp")).count() == 0
    assert [r["state"] for r in R.state_revenue(t, OrderFilter(state="SP")).collect()] == ["SP"]
