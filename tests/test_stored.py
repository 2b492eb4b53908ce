"""Jobs that store tables find copies and broken keys without moving whole rows."""

import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from shopgauge import jobs
from shopgauge.operators.cleaning import drop_rare_duplicates
from shopgauge.operators.quality import check_foreign_keys, check_primary_keys
from shopgauge.plans.cube import dashboard_cube
from shopgauge.plans.customers import rfm_segment_table
from shopgauge.sources.loading import stored_tables
from shopgauge.sources.tables import load_tables, stored_once, tables_from_raw
from tests.fixtures import EDGE, counted, raw_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_rare_duplicates_go_like_any_others(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("b", "c", float("nan")), ("b", "c", float("nan")), ("b", "c", 1.0), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double").repartition(3)
    kept = drop_rare_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(repr(r).replace("-0.0", "0.0") for r in kept.collect()) == sorted(repr(r).replace("-0.0", "0.0") for r in df.distinct().collect())


def test_loads_group_no_rows_without_a_copy(spark):
    tables = stored_tables(raw_tables(spark), impute=False, payment_ids=False)
    for name in ("orders", "order_items", "reviews", "customers"):
        plan = _plan(tables[name])
        assert "RepartitionByExpression" not in plan and "LeftAnti" in plan


def test_medians_rest_on_stored_products(spark):
    # Made-up rows: a product twice, and one without an id or measures.
    raw = raw_tables(spark, EDGE | {"products": EDGE["products"] + "\np2,sem_traducao,205\n,,"})
    products, read = counted(spark, raw["products"])
    got = stored_tables(raw | {"products": products}, payment_ids=False)["products"]
    assert sorted((r["product_id"] or "", r["product_weight_g"]) for r in got.collect()) == [("", 152.5), ("p1", 100), ("p2", 205), ("p3", 152.5)]
    assert read.value <= 3 * raw["products"].count()  # to hash them, for those without a copy, and for the others


def test_text_keys_are_checked_by_short_digests(spark):
    tables = stored_tables(raw_tables(spark), impute=False)
    for report in (check_primary_keys(tables), check_foreign_keys(tables)):
        assert "Aggregate [_k0" in _plan(report)
        assert not re.search(r"Aggregate \[\w+_id#\d+L?(, _null#\d+)?\],", _plan(report))


def test_tables_stored_once_equal_loaded_ones(spark, data_dir):
    stored, loaded = stored_once(spark, f"{data_dir}/sf0.001"), load_tables(spark, f"{data_dir}/sf0.001")
    for name, table in stored.as_dict().items():
        assert _rows(table) == _rows(getattr(loaded, name)), name
        assert "Aggregate" not in _plan(table)


@pytest.mark.parametrize("search", [jobs.search_pages, jobs.search_drilldown])
def test_searches_look_for_copies_once(spark, data_dir, search):
    assert "RepartitionByExpression" not in _plan(search(spark, f"{data_dir}/sf0.001"))


def test_segments_rest_on_stored_columns(spark):
    assert "LogicalRDD" not in _plan(rfm_segment_table(tables_from_raw(raw_tables(spark))))


def test_cube_groups_each_level_apart(spark):
    cube = dashboard_cube(tables_from_raw(raw_tables(spark)))
    assert len(re.findall(r"Generate explode\(.*types#", _plan(cube))) == 4
    assert cube.where(F.col("month").isNull() & (F.col("state") == "All")).count()


def test_classifiers_keep_pandas_out_of_the_tasks():
    code = "import sys, shopgauge.llm.quality, shopgauge.llm.toxicity; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code]).returncode == 0
