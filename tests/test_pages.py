"""Pages hold exactly the rows of the reports and drill-downs they are made of."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from shopgauge.model import OrderFilter
from shopgauge.plans import customers as C
from shopgauge.plans import entities as E
from shopgauge.plans import reports as R
from shopgauge.plans.pages import busiest_seller, dashboard_panels, search_pages
from shopgauge.sources.tables import load_tables


@pytest.mark.parametrize("f", [None, OrderFilter(start="2022-01-01", payment_type="voucher", segment="Champions")])
def test_panels_equal_the_reports(spark, data_dir, f):
    t = load_tables(spark, f"{data_dir}/odd")
    segment = f.segment if f else None
    reports = {
        "executive_kpis": R.executive_kpis(t, f), "segment_performance": C.segment_performance(t, segment),
        "top_segment_share": C.top_segment_share(t, segment), "monthly_revenue": R.monthly_revenue(t, f),
        "state_revenue": R.state_revenue(t, f), "top_states": R.top_states(t, f),
        "category_performance": R.category_performance(t, f), "category_totals": R.category_totals(t, f),
        "payment_shares": R.payment_shares(t, f), "payment_totals": R.payment_totals(t, f),
        "delivery_kpis": R.delivery_kpis(t, f), "delivery_by_state": R.delivery_by_state(t, f),
        "top_categories_revenue": R.top_categories(t, f), "top_categories_items": R.top_categories(t, f, by="items"),
        "delivery_rankings_speed": R.delivery_rankings(t, f), "delivery_rankings_late": R.delivery_rankings(t, f, by="late"),
    }
    got = defaultdict(dict)
    for r in dashboard_panels(t, f).collect():
        got[r["panel"]][r["position"], r["measure"]] = r["label"], r["value"]
    for name, report in reports.items():
        expected = {}
        for position, row in enumerate(report.collect(), 1):
            values = row.asDict()
            label = next((str(v) for v in values.values() if isinstance(v, str | dt.date)), None)
            expected |= {(position, c): (label, float(v)) for c, v in values.items() if isinstance(v, int | float | Decimal)}
        assert got.get(name, {}) == expected, name


def test_search_pages_equal_the_drill_downs(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    seller = busiest_seller(t)
    matches = E.entity_search(t, seller)
    target = E.resolve_entity(t, matches).first()
    got = defaultdict(dict)
    for r in search_pages(t, seller).collect():
        assert r["value"] is not None
        got[r["section"]].setdefault((r["entity_id"], r["position"]), {})[r["field"]] = r["value"]
    person, order = target["customer_unique_id"], target["order_id"]
    views = {
        "seller_profile": ("seller_id", seller, E.seller_profile(t)), "seller_orders": ("seller_id", seller, E.seller_orders(t)),
        "customer_profile": ("customer_unique_id", person, E.customer_profile(t)), "order_history": ("customer_unique_id", person, E.order_history(t)),
        "order_header": ("order_id", order, E.order_header(t)), "order_products": ("order_id", order, E.order_products(t).orderBy("order_item_id")),
        "order_sellers": ("order_id", order, E.order_sellers(t).orderBy("seller_id")), "order_payment_summary": ("order_id", order, E.order_payment_summary(t)),
        "order_best_review": ("order_id", order, E.order_best_review(t)), "order_timeline": ("order_id", order, E.order_timeline(t)),
    }
    assert set(got) <= set(views) and len(got["seller_orders"]) > 20
    for name, (column, key, view) in views.items():
        rows = [r.asDict() for r in view.collect() if r[column] == key]
        assert got[name] == {(key, i): {c: str(v) for c, v in r.items() if v is not None} for i, r in enumerate(rows, 1)}, name
