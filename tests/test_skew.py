"""Salted joins match exactly the rows of the plain join, hot keys included."""

import pytest
from pyspark.sql import functions as F

from shopgauge.operators.skew import hot_keys, salted_join


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up items: product p0 holds a third of all rows; some items have no product row.
    items = spark.range(3000).select(
        F.col("id").alias("item"),
        F.when(F.col("id") % 3 == 0, F.lit("p0")).otherwise(F.format_string("p%d", F.col("id") % 97)).alias("product_id"),
    )
    products = spark.range(90).select(
        F.format_string("p%d", "id").alias("product_id"), (F.col("id") * 10).alias("weight")
    )
    twice = products.where(F.col("product_id") == "p0").withColumn("weight", F.lit(-1))
    return items, products.unionByName(twice)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(skewed, how):
    items, products = skewed
    plain = items.join(products, "product_id", how)
    salted = salted_join(items, products, ["product_id"], how, rows_per_task=100)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_hot_key_found_and_split(skewed):
    items, _ = skewed
    hot = {r["product_id"]: r["_salts"] for r in hot_keys(items, ["product_id"], rows_per_task=100).collect()}
    rows = items.where(F.col("product_id") == "p0").count()
    assert hot == {"p0": -(-rows // 100)}


def test_hot_key_spreads_over_tasks(spark, skewed):
    items, products = skewed
    joined = salted_join(items, products, ["product_id"], "inner", rows_per_task=100)
    per_task = joined.where(F.col("product_id") == "p0").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) < 2 * 1000


@pytest.mark.parametrize("name", ["order_detail", "order_products", "order_sellers", "category_performance"])
def test_reports_with_every_key_salted(spark, data_dir, monkeypatch, name):
    from shopgauge import jobs
    from shopgauge.operators import skew
    from shopgauge.reference_sql import reference_sql
    from tests.compare import difference, duckdb_over, rows_of_duckdb, rows_of_spark

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3)
    root = f"{data_dir}/sf0.001"
    got = rows_of_spark(getattr(jobs, name)(spark, root))
    want = rows_of_duckdb(duckdb_over(root), reference_sql(name))
    assert difference(got, want) is None, difference(got, want)
