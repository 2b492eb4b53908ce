"""Runnable jobs: each takes a Spark session and the folder of raw exports.

These are the entry points a scheduler or notebook calls. Each reads the raw
tables under ``root`` (one Parquet export per table), loads them the standard
way and runs one report with its default parameters; the functions in
``shopgauge.plans`` take a loaded ``Tables`` and explicit parameters instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.model import OrderFilter
from shopgauge.plans import customers as C
from shopgauge.plans import entities as E
from shopgauge.plans import filters as FL
from shopgauge.plans import reports as R
from shopgauge.sources.tables import load_tables, stored_once

# The half-year window used by the filtered variants of the dashboard jobs.
FIRST_HALF_2022 = OrderFilter(start="2022-01-01", end="2022-06-30")


def _t(spark: SparkSession, root: str):
    return load_tables(spark, root)


def top_customer_state(t) -> str | None:
    """The state holding the most customer records (ties by name); one small value."""
    row = (
        t.customers.groupBy("customer_state").count()
        .orderBy(F.col("count").desc(), F.col("customer_state").asc())
        .select("customer_state")
        .first()
    )
    return None if row is None else row[0]


# customer models
def customer_summary(spark, root) -> DataFrame:
    return C.customer_summary(_t(spark, root))


def customer_summary_count_once(spark, root) -> DataFrame:
    return C.customer_summary(_t(spark, root), count_once=True)


def top_customers(spark, root) -> DataFrame:
    return C.top_customers(_t(spark, root))


def rfm_metrics(spark, root) -> DataFrame:
    return C.rfm_metrics(_t(spark, root))


def rfm_scores(spark, root) -> DataFrame:
    return C.rfm_scores(_t(spark, root))


def rfm_segments(spark, root) -> DataFrame:
    return C.rfm_segments(_t(spark, root))


def rfm_segments_recent_high(spark, root) -> DataFrame:
    return C.rfm_segments(_t(spark, root), recent_is_high=True)


def segment_kpis(spark, root) -> DataFrame:
    return C.segment_kpis(_t(spark, root))


def segment_performance(spark, root) -> DataFrame:
    return C.segment_performance(_t(spark, root))


def segment_performance_at_risk(spark, root) -> DataFrame:
    return C.segment_performance(_t(spark, root), "At Risk")


def top_segment_share(spark, root) -> DataFrame:
    return C.top_segment_share(_t(spark, root))


# filters
def order_date_bounds(spark, root) -> DataFrame:
    return FL.order_date_bounds(load_tables(spark, root, dedup=False))


def filter_options(spark, root) -> DataFrame:
    return FL.filter_options(load_tables(spark, root, dedup=False))


def filter_by_date(spark, root) -> DataFrame:
    return FL.filter_by_date(_t(spark, root), FIRST_HALF_2022.start, FIRST_HALF_2022.end)


def filter_by_state(spark, root) -> DataFrame:
    t = _t(spark, root)
    return FL.filter_by_state(t, top_customer_state(t))


def filter_by_segment(spark, root) -> DataFrame:
    return FL.filter_by_segment(_t(spark, root), "Champions")


def filter_by_payment_type(spark, root) -> DataFrame:
    return FL.filter_by_payment_type(_t(spark, root), "voucher")


def order_scope(spark, root) -> DataFrame:
    return FL.order_scope(_t(spark, root))


def order_scope_combined(spark, root) -> DataFrame:
    t = _t(spark, root)
    f = OrderFilter("2022-01-01", "2022-06-30", top_customer_state(t), "Champions", "credit_card")
    return FL.order_scope(t, f)


# whole-business reports
def global_kpis(spark, root) -> DataFrame:
    return R.global_kpis(_t(spark, root))


def monthly_sales(spark, root) -> DataFrame:
    return R.monthly_sales(_t(spark, root))


def state_sales(spark, root) -> DataFrame:
    return R.state_sales(_t(spark, root))


def top_raw_categories(spark, root) -> DataFrame:
    return R.top_raw_categories(_t(spark, root))


# dashboard panels (default filter)
def executive_kpis(spark, root) -> DataFrame:
    return R.executive_kpis(_t(spark, root))


def executive_kpis_count_once(spark, root) -> DataFrame:
    return R.executive_kpis(_t(spark, root), count_once=True)


def monthly_revenue(spark, root) -> DataFrame:
    return R.monthly_revenue(_t(spark, root))


def state_revenue(spark, root) -> DataFrame:
    return R.state_revenue(_t(spark, root))


def top_states(spark, root) -> DataFrame:
    return R.top_states(_t(spark, root))


def category_performance(spark, root) -> DataFrame:
    return R.category_performance(_t(spark, root))


def category_totals(spark, root) -> DataFrame:
    return R.category_totals(_t(spark, root))


def top_categories(spark, root) -> DataFrame:
    return R.top_categories(_t(spark, root))


def top_categories_by_items(spark, root) -> DataFrame:
    return R.top_categories(_t(spark, root), by="items")


def payment_methods(spark, root) -> DataFrame:
    return R.payment_methods(_t(spark, root))


def payment_shares(spark, root) -> DataFrame:
    return R.payment_shares(_t(spark, root))


def payment_totals(spark, root) -> DataFrame:
    return R.payment_totals(_t(spark, root))


def delivery_kpis(spark, root) -> DataFrame:
    return R.delivery_kpis(_t(spark, root))


def delivery_by_state(spark, root) -> DataFrame:
    return R.delivery_by_state(_t(spark, root))


def delivery_rankings(spark, root) -> DataFrame:
    return R.delivery_rankings(_t(spark, root))


def delivery_rankings_late(spark, root) -> DataFrame:
    return R.delivery_rankings(_t(spark, root), by="late")


# dashboard panels over the first half of 2022
def executive_kpis_first_half_2022(spark, root) -> DataFrame:
    return R.executive_kpis(_t(spark, root), FIRST_HALF_2022)


def monthly_revenue_first_half_2022(spark, root) -> DataFrame:
    return R.monthly_revenue(_t(spark, root), FIRST_HALF_2022)


def category_performance_first_half_2022(spark, root) -> DataFrame:
    return R.category_performance(_t(spark, root), FIRST_HALF_2022)


def payment_methods_first_half_2022(spark, root) -> DataFrame:
    return R.payment_methods(_t(spark, root), FIRST_HALF_2022)


def delivery_by_state_first_half_2022(spark, root) -> DataFrame:
    return R.delivery_by_state(_t(spark, root), FIRST_HALF_2022)


# search and drill-down (every entity)
SEARCH_TERM = "ab1"


def entity_search(spark, root) -> DataFrame:
    return E.entity_search(_t(spark, root), SEARCH_TERM)


def resolve_entity(spark, root) -> DataFrame:
    t = _t(spark, root)
    return E.resolve_entity(t, E.entity_search(t, SEARCH_TERM))


def seller_profile(spark, root) -> DataFrame:
    return E.seller_profile(_t(spark, root))


def seller_orders(spark, root) -> DataFrame:
    return E.seller_orders(_t(spark, root))


def customer_profile(spark, root) -> DataFrame:
    return E.customer_profile(_t(spark, root))


def customer_card(spark, root) -> DataFrame:
    return E.customer_card(_t(spark, root))


def order_history(spark, root) -> DataFrame:
    return E.order_history(_t(spark, root))


def customer_spend_series(spark, root) -> DataFrame:
    return E.customer_spend_series(_t(spark, root))


def order_detail(spark, root) -> DataFrame:
    return E.order_detail(_t(spark, root))


def order_payment_summary(spark, root) -> DataFrame:
    return E.order_payment_summary(_t(spark, root))


def order_best_review(spark, root) -> DataFrame:
    return E.order_best_review(_t(spark, root))


def order_header(spark, root) -> DataFrame:
    return E.order_header(_t(spark, root))


def order_products(spark, root) -> DataFrame:
    return E.order_products(_t(spark, root))


def order_sellers(spark, root) -> DataFrame:
    return E.order_sellers(_t(spark, root))


def order_timeline(spark, root) -> DataFrame:
    return E.order_timeline(_t(spark, root))


# whole-page jobs
def dashboard_refresh(spark, root) -> DataFrame:
    from shopgauge.plans.dashboard import dashboard_refresh as refresh

    return refresh(_t(spark, root), with_copies=load_tables(spark, root, dedup=False))


def search_drilldown(spark, root) -> DataFrame:
    from shopgauge.plans.dashboard import search_drilldown as drill

    return drill(stored_once(spark, root), SEARCH_TERM)


def register_views(spark, root) -> DataFrame:
    from shopgauge.plans.dashboard import register_views as register

    return register(spark, _t(spark, root))


def report_csv_export(spark, root, target: str | None = None) -> DataFrame:
    from shopgauge.plans.dashboard import export_reports
    from shopgauge.session import new_run_dir

    return export_reports(_t(spark, root), target or new_run_dir(spark, "report-csv"))


# approximate variants
def approx_global_kpis(spark, root) -> DataFrame:
    from shopgauge.plans.approx import approx_global_kpis as run

    return run(_t(spark, root))


def approx_seller_profile(spark, root) -> DataFrame:
    from shopgauge.plans.approx import approx_seller_profile as run

    return run(_t(spark, root))


def approx_impute_median(spark, root) -> DataFrame:
    from shopgauge.plans.approx import approx_impute_median as run

    return run(_t(spark, root))


# profiling, cleaning and validation
def _raw(spark, root):
    from shopgauge.sources.tables import read_raw_tables

    return read_raw_tables(spark, root)


def _deduped(spark, root):
    from shopgauge.sources.loading import deduplicated

    return deduplicated(_raw(spark, root))


def _stored(spark, root, payment_ids=True):
    from shopgauge.sources.loading import stored_tables

    return stored_tables(_raw(spark, root), impute=False, payment_ids=payment_ids)


def table_profile(spark, root) -> DataFrame:
    from shopgauge.operators.quality import table_profile as run

    return run(_raw(spark, root))


def null_counts(spark, root) -> DataFrame:
    from shopgauge.operators.quality import null_counts as run

    return run(_raw(spark, root))


def drop_duplicate_rows(spark, root) -> DataFrame:
    from shopgauge.model import CLEANED_RAW_TABLES
    from shopgauge.operators.quality import dedup_report

    raw = _raw(spark, root)
    return dedup_report({name: raw[name] for name in CLEANED_RAW_TABLES})


def coerce_timestamps(spark, root) -> DataFrame:
    from shopgauge.operators.quality import coerce_order_timestamps

    return coerce_order_timestamps(_raw(spark, root)["shop_orders"])


def fill_constants(spark, root) -> DataFrame:
    from shopgauge.operators.quality import fill_report

    return fill_report(_deduped(spark, root))


def impute_median(spark, root) -> DataFrame:
    from shopgauge.operators.quality import median_report

    return median_report(_deduped(spark, root)["products"])


def cast_money(spark, root) -> DataFrame:
    from shopgauge.operators.quality import money_report

    return money_report(_deduped(spark, root))


def check_columns(spark, root) -> DataFrame:
    from shopgauge.operators.quality import check_columns as run

    return run(_stored(spark, root, payment_ids=False))


def validation_report(spark, root) -> DataFrame:
    from shopgauge.sources.loading import validation_report as run

    return run(_stored(spark, root))


def check_primary_keys(spark, root) -> DataFrame:
    from shopgauge.operators.quality import check_primary_keys as run

    return run(_stored(spark, root))


def check_foreign_keys(spark, root) -> DataFrame:
    from shopgauge.operators.quality import check_foreign_keys as run

    return run(_stored(spark, root, payment_ids=False))


def payment_surrogate_key(spark, root) -> DataFrame:
    from shopgauge.operators.quality import add_payment_ids

    return add_payment_ids(_t(spark, root).payments)


def conform_schema(spark, root) -> DataFrame:
    from shopgauge.sources.loading import conform_report

    return conform_report(_raw(spark, root))


# loads into stored snapshots
def snapshot_load(spark, root, target: str | None = None) -> DataFrame:
    from shopgauge.session import new_run_dir
    from shopgauge.sources.loading import snapshot_load as run

    return run(spark, _raw(spark, root), target or new_run_dir(spark, "snapshot"))


def quarantine_load(spark, root, target: str | None = None) -> DataFrame:
    from shopgauge.session import new_run_dir
    from shopgauge.sources.loading import quarantine_load as run

    return run(spark, _raw(spark, root), target or new_run_dir(spark, "quarantine"))


def full_refresh(spark, root, target: str | None = None) -> DataFrame:
    from shopgauge.session import new_run_dir
    from shopgauge.sources.loading import full_refresh as run

    return run(spark, _raw(spark, root), target or new_run_dir(spark, "store"))


def replace_lookup(spark, root, target: str | None = None) -> DataFrame:
    from shopgauge.session import new_run_dir
    from shopgauge.sources.loading import replace_lookup as run

    return run(spark, _raw(spark, root)["category_translation"], target or new_run_dir(spark, "lookup"))


def monthly_incremental_load(spark, root, target: str | None = None, stop_after: int | None = None) -> DataFrame:
    from shopgauge.session import new_run_dir
    from shopgauge.sources.incremental import MonthlyLoad

    return MonthlyLoad(spark, target or new_run_dir(spark, "monthly-load")).run(_t(spark, root), stop_after)


# geography
def zip_locations(spark, root) -> DataFrame:
    from shopgauge.plans.geography import zip_locations as run

    return run(_t(spark, root))


def delivery_by_distance(spark, root) -> DataFrame:
    from shopgauge.plans.geography import delivery_by_distance as run

    return run(_t(spark, root))


def snapshot_dashboard_refresh(spark, root, target: str | None = None) -> DataFrame:
    """Load the exports into a fresh snapshot, then refresh the dashboard from the snapshot."""
    from shopgauge.plans.dashboard import dashboard_refresh as refresh
    from shopgauge.session import new_run_dir
    from shopgauge.sources.loading import full_refresh as load, replace_lookup as load_lookup
    from shopgauge.sources.snapshot import load_snapshot_tables

    store = target or new_run_dir(spark, "snapshot-dashboard")
    raw = _raw(spark, root)
    load(spark, raw, store).collect()
    load_lookup(spark, raw["category_translation"], store).collect()
    return refresh(load_snapshot_tables(spark, store))


def cohort_retention(spark, root) -> DataFrame:
    return C.cohort_retention(_t(spark, root))


def delivery_by_seller(spark, root) -> DataFrame:
    return R.delivery_by_seller(_t(spark, root))


def segment_migration(spark, root) -> DataFrame:
    return C.segment_migration(_t(spark, root), "2022-12-31", "2023-08-31")


def payment_reconciliation(spark, root) -> DataFrame:
    from shopgauge.plans.reconciliation import payment_reconciliation as run

    return run(_t(spark, root))


def category_affinity(spark, root) -> DataFrame:
    from shopgauge.plans.baskets import category_affinity as run

    return run(_t(spark, root))


def review_terms(spark, root) -> DataFrame:
    from shopgauge.plans.reviews import review_terms as run

    return run(_deduped(spark, root)["order_reviews"])


def late_delivery_risk(spark, root) -> DataFrame:
    from shopgauge.plans.late_risk import late_delivery_risk as run

    return run(_t(spark, root))


def dashboard_panels(spark, root) -> DataFrame:
    from shopgauge.plans.pages import dashboard_panels as run

    return run(_t(spark, root))


def search_pages(spark, root) -> DataFrame:
    from shopgauge.plans.pages import busiest_seller, search_pages as run

    t = stored_once(spark, root)
    return run(t, busiest_seller(t) or "")


def seller_delays(spark, root) -> DataFrame:
    from shopgauge.plans.handover import seller_delays as run

    return run(_t(spark, root))


def dashboard_cube(spark, root) -> DataFrame:
    from shopgauge.plans.cube import dashboard_cube as run

    return run(stored_once(spark, root))


def city_sales(spark, root) -> DataFrame:
    from shopgauge.plans.cities import city_sales as run

    return run(_t(spark, root))


def demand_forecast(spark, root, cutoff: str = "2023-05-31") -> DataFrame:
    from shopgauge.plans.forecast import demand_forecast as run

    return run(_t(spark, root), cutoff)


def export_changes(spark, root) -> DataFrame:
    """Changes that the exports named ``later_`` bring to those without."""
    from shopgauge.sources.changes import RECORD_KEYS, export_changes as run
    from shopgauge.sources.tables import read_raw_table

    later = {name: read_raw_table(spark, root, name, f"later_{name}") for name in RECORD_KEYS}
    return run(_raw(spark, root), later)
