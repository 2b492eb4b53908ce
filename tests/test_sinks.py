"""Loads and exports: snapshots become visible whole, reruns replace, failures write nothing."""

import os

import pytest
from pyspark.sql import functions as F

from shopgauge.plans import customers as C
from shopgauge.plans import dashboard as D
from shopgauge.plans import reports as R
from shopgauge.sources.csv_files import write_report_csv
from shopgauge.sources.incremental import MonthlyLoad
from shopgauge.sources.loading import ConstraintViolation, full_refresh, replace_lookup, snapshot_load
from shopgauge.sources.snapshot import SnapshotStore
from shopgauge.sources.tables import read_raw_tables, tables_from_raw
from tests.fixtures import raw_tables


def _counts(df):
    return {r["table"]: r["rows"] for r in df.collect()}


def test_snapshot_load_on_clean_data(spark, scratch):
    raw = raw_tables(spark)
    got = _counts(snapshot_load(spark, raw, scratch))
    assert got == {"customers": 7, "products": 3, "sellers": 3, "orders": 8, "order_items": 4, "payments": 8,
                   "reviews": 4, "geolocation": 1, "product_category_name_translation": 1}
    store = SnapshotStore(spark, scratch)
    products = {r["product_id"]: r for r in store.table("products").collect()}
    assert products["p3"]["product_weight_g"] == 152.5 and products["p3"]["product_category_name"] == "Unknown"
    assert sorted(r["payment_id"] for r in store.table("payments").collect()) == list(range(1, 9))
    again = _counts(snapshot_load(spark, raw, scratch))
    assert again == got
    assert store.table("orders").count() == 8


def test_snapshot_load_fails_without_writing(spark, data_dir, scratch):
    with pytest.raises(ConstraintViolation):
        snapshot_load(spark, read_raw_tables(spark, f"{data_dir}/sf0.001"), scratch)
    assert not os.path.exists(os.path.join(scratch, "commits"))


def test_full_refresh_twice_gives_same_tables(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    first = _counts(full_refresh(spark, raw, scratch))
    orders_first = SnapshotStore(spark, scratch).table("orders")
    rows_first = sorted(orders_first.collect())
    second = _counts(full_refresh(spark, raw, scratch))
    assert first == second
    assert sorted(SnapshotStore(spark, scratch).table("orders").collect()) == rows_first
    assert second["geolocation"] == raw["geolocation"].count()


def test_replace_lookup(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    assert replace_lookup(spark, raw["category_translation"], scratch).first()["rows"] == 62
    stored = SnapshotStore(spark, scratch).table("product_category_name_translation")
    assert stored.columns == raw["category_translation"].columns


def test_report_export_reads_back(spark, data_dir, scratch):
    t = tables_from_raw(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    got = _counts(D.export_reports(t, scratch).withColumnRenamed("report", "table"))
    assert got["months"] == R.monthly_revenue(t).count()
    assert got["segments"] == C.segment_performance(t).count()
    back = spark.read.option("header", True).csv(f"{scratch}/states")
    assert back.columns == ["state", "revenue"]


def test_report_text_keeps_its_spaces(spark, scratch):
    rows = [(" SP ", 1), ("a,\"b\"\nc", 2), (None, 3)]
    write_report_csv(spark.createDataFrame(rows, "state string, orders int").coalesce(1), f"{scratch}/report")
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{scratch}/report")
    assert [(r["state"], int(r["orders"])) for r in back.collect()] == rows


def test_register_views(spark, data_dir):
    t = tables_from_raw(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    got = {r["view_name"]: r["rows"] for r in D.register_views(spark, t).collect()}
    assert got["customer360_view"] == C.customer_summary(t).count()
    assert spark.sql("SELECT count(*) FROM customer_rfm_view").first()[0] == got["customer_rfm_view"]


def test_monthly_load_resume_and_replay(spark, data_dir, scratch):
    t = tables_from_raw(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    full = sorted(MonthlyLoad(spark, f"{scratch}/full").run(t).collect())
    partial = MonthlyLoad(spark, f"{scratch}/partial")
    partial.run(t, stop_after=2)
    assert sorted(partial.run(t).collect()) == full
    staging, batches = partial.stage(t)
    partial.load_batch(staging, batches[0])
    assert sorted(partial.row_counts().collect()) == full
    orders = partial.table("orders")
    assert orders.count() == t.orders.count()
    assert orders.where(F.col("order_id").isNull()).count() == 0


def test_reports_on_snapshot_equal_reports_on_raw(spark, data_dir, scratch):
    from shopgauge.sources.snapshot import load_snapshot_tables

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    full_refresh(spark, raw, scratch)
    replace_lookup(spark, raw["category_translation"], scratch)
    stored = load_snapshot_tables(spark, scratch)
    loaded = tables_from_raw(raw)
    for report in (R.executive_kpis, R.category_performance, R.delivery_by_state, C.segment_kpis):
        assert sorted(report(stored).collect()) == sorted(report(loaded).collect()), report.__name__


def test_date_filter_prunes_snapshot_months(spark, data_dir, scratch):
    from shopgauge.model import OrderFilter
    from shopgauge.sources.snapshot import load_snapshot_tables

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    full_refresh(spark, raw, scratch)
    replace_lookup(spark, raw["category_translation"], scratch)
    stored = load_snapshot_tables(spark, scratch)
    f = OrderFilter(start="2022-01-01", end="2022-06-30")
    report = R.monthly_revenue(stored, f)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan or "purchase_month#" in plan.split("PartitionFilters")[1]
    assert sorted(report.collect()) == sorted(R.monthly_revenue(tables_from_raw(raw), f).collect())
    assert stored.orders.count() == tables_from_raw(raw).orders.count()
