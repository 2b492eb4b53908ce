"""The ranking in ranges equals Spark's own window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopgauge.operators.ranking import SortKey, ntiles, positions, sequential_ids


def _people(spark, n, seed=3, null_share=0.1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        value = None if rng.random() < null_share else rng.choice([1, 1, 1, 2, 3, 5, 8])  # heavy ties
        rows.append((f"p{i:05d}", value, rng.randint(0, 400)))
    return spark.createDataFrame(rows, "pid string, v int, w int")


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 7, 60, 997])
@pytest.mark.parametrize("descending,nulls_first", [(False, False), (True, True), (True, False)])
def test_ntiles_match_builtin(spark, n, descending, nulls_first):
    df = _people(spark, n).repartition(7)
    col = F.col("v")
    order = (col.desc_nulls_first() if nulls_first else col.desc_nulls_last()) if descending else (
        col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
    want = df.withColumns({
        "t": F.ntile(5).over(Window.orderBy(order, F.col("pid"))),
        "u": F.ntile(5).over(Window.orderBy("w", "pid")),
    }).collect()
    orders = {"t": SortKey("v", descending=descending, nulls_first=nulls_first), "u": SortKey("w")}
    got = ntiles(df, orders, "pid", 5, rows_per_bucket=50).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_sequential_ids_are_gapless_and_ordered(spark):
    df = _people(spark, 500)
    want = df.withColumn("id", F.row_number().over(Window.orderBy(F.col("v").asc_nulls_last(), "pid")))
    for extra in ({}, {"rows_per_bucket": 40}):
        got = sequential_ids(df, [SortKey("v"), SortKey("pid")], "id", **extra)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_weighted_positions_partitioned(spark):
    df = _people(spark, 300).withColumn("g", F.col("w") % 3)
    w = Window.partitionBy("g").orderBy("w", "pid").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("pos", F.coalesce(F.sum("w").over(w), F.lit(0)).cast("long"))
    for extra in ({}, {"rows_per_bucket": 30}):
        got = positions(df, [SortKey("w"), SortKey("pid")], "pos", partition_by=["g"], weight="w", **extra)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_tiles_need_no_shuffle_of_whole_rows(spark):
    df = _people(spark, 200)
    plan = ntiles(df, {"t": SortKey("v")}, "pid", 5, rows_per_bucket=20)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert not any(step in text for step in ("Exchange", "Window", "Sort", "Python"))


@pytest.mark.parametrize("recent_is_high", [False, True])
def test_rfm_scores_match_builtin(spark, data_dir, recent_is_high):
    from shopgauge.plans.customers import rfm_metrics, rfm_scores
    from shopgauge.sources.tables import load_tables

    t = load_tables(spark, f"{data_dir}/sf0.01")
    recency = F.col("last_purchase_date")
    recency = recency.asc_nulls_last() if recent_is_high else recency.desc_nulls_first()
    orders = {"recency_score": recency, "frequency_score": F.col("frequency"), "monetary_score": F.col("monetary").asc_nulls_last()}
    want = rfm_metrics(t).withColumns({name: F.ntile(5).over(Window.orderBy(key, "customer_unique_id")) for name, key in orders.items()})
    got = rfm_scores(t, recent_is_high, rows_per_bucket=997)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
