"""Whole-page jobs agree with the single panels they are built from."""

import json

import pytest
from pyspark.sql import functions as F

from shopgauge.model import OrderFilter
from shopgauge.plans import dashboard as D
from shopgauge.plans import entities as E
from shopgauge.plans import reports as R
from shopgauge.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.001")


def _panel(df, name):
    return [json.loads(r["row"]) for r in df.where(F.col("panel") == name).collect()]


def test_dashboard_refresh_panels_match(spark, t):
    f = OrderFilter(start="2021-06-01", end="2022-12-31")
    page = D.dashboard_refresh(t, f)
    page.cache()
    kpis = _panel(page, "executive_kpis")
    want = R.executive_kpis(t, f).first()
    assert len(kpis) == 1 and kpis[0]["total_orders"] == want["total_orders"]
    assert str(want["total_revenue"]) == str(kpis[0]["total_revenue"])
    months = {m["month"]: m["revenue"] for m in _panel(page, "monthly_revenue")}
    assert len(months) == R.monthly_revenue(t, f).count()
    assert {p["payment_type"] for p in _panel(page, "payment_shares")} == {
        r["payment_type"] for r in R.payment_methods(t, f).collect()}
    page.unpersist()


def test_search_drilldown_sections_match_keyed_calls(spark, t):
    out = D.search_drilldown(t, "a")
    out.cache()
    targets = E.resolve_entity(t, E.entity_search(t, "a"))
    people = targets.where(F.col("customer_unique_id").isNotNull()).select("customer_unique_id").distinct()
    pairs = targets.where(F.col("order_id").isNotNull()).select("customer_unique_id", "order_id").distinct()
    assert out.where(F.col("section") == "match").count() == targets.count()
    assert out.where(F.col("section") == "history").count() == E.order_history(t, people).count()
    assert out.where(F.col("section") == "order_detail").count() == E.order_detail(t, pairs).count()
    assert out.where(F.col("section") == "profile").count() == E.customer_profile(t, people).count()
    out.unpersist()


def test_snapshot_dashboard_equals_raw_dashboard(spark, data_dir, scratch):
    from shopgauge import jobs

    root = f"{data_dir}/sf0.001"
    via_snapshot = jobs.snapshot_dashboard_refresh(spark, root, f"{scratch}/store")
    direct = jobs.dashboard_refresh(spark, root)
    assert sorted(via_snapshot.collect()) == sorted(direct.collect())


@pytest.mark.parametrize("run", [D.dashboard_refresh, lambda t: D.export_reports(t, "unused")], ids=["refresh", "export"])
def test_filtered_orders_are_found_once_for_all_reports(spark, t, monkeypatch, run):
    reads = []
    monkeypatch.setattr(D, "write_report_csv", lambda df, path: reads.append(df))
    monkeypatch.setattr(D, "read_report_csv", lambda spark, path: spark.range(1))
    monkeypatch.setattr(D, "_as_rows", lambda name, df: reads.append(df) or spark.range(1))
    run(t)
    assert len(reads) >= 6
    # Only the dates to choose from may need the table again.
    assert sum(any("shop_orders" in file for file in df.inputFiles()) for df in reads) <= 1
