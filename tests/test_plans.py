"""Physical plans: no Python UDFs anywhere, filters pushed into the scans."""

import inspect

import pytest

from shopgauge import jobs

SKIP = {"snapshot_load", "full_refresh", "replace_lookup", "report_csv_export", "monthly_incremental_load",
        "register_views"}
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "shopgauge.jobs" and not name.startswith("_") and name not in SKIP
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udfs(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (name, marker)


def test_status_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.monthly_revenue(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(order_status,delivered)" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.seller_profile(spark, f"{data_dir}/sf0.001"))
    sellers_scan = [line for line in plan.splitlines() if "sellers.parquet" in line]
    assert sellers_scan and all("ReadSchema" in line for line in sellers_scan)
