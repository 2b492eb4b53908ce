"""Exports that come later or under other column names; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from shopgauge.functions.numeric import share, to_money
from shopgauge.functions.temporal import parse_timestamp
from shopgauge.plans import entities as E
from shopgauge.plans import reports as R
from shopgauge.sources.incremental import MonthlyLoad
from shopgauge.sources.tables import load_tables, read_raw_table, read_raw_tables, tables_from_raw
from shopgauge.streaming.jobs import stream_monthly_revenue
from tests.fixtures import EDGE, counted, raw_tables


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_later_export_is_merged_by_key(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    orders = raw["shop_orders"]
    early = {**raw, "shop_orders": orders.where("order_purchase_timestamp < '2021-09'")}
    moved = orders.where("order_purchase_timestamp < '2021-03'").withColumn("order_purchase_timestamp", F.lit("2023-01-15 10:00:00"))
    late = {**raw, "shop_orders": orders.where("order_purchase_timestamp >= '2021-03'").unionByName(moved)}
    load = MonthlyLoad(spark, f"{scratch}/store")
    load.run(tables_from_raw(early))
    load.run(tables_from_raw(late))
    expected = tables_from_raw({**raw, "shop_orders": late["shop_orders"]}).orders
    stored = load.table("orders")
    assert stored.count() == stored.select("order_id").distinct().count()
    kept = tables_from_raw(early).orders.join(expected, "order_id", "left_anti")
    assert _rows(stored) == _rows(expected.unionByName(kept))
    attempts = load.committed().count()
    load.run(tables_from_raw(late))
    assert load.committed().count() == attempts


def test_monthly_load_reads_every_order_once(spark, scratch):
    # Made-up rows: payments without an order, one of them twice, and a copied order.
    order = "\no8,c4,delivered,2018-06-01 00:00:00,2018-06-05 00:00:00,2018-06-10 00:00:00"
    raw = raw_tables(spark, EDGE | {
        "shop_orders": EDGE["shop_orders"] + order,
        "order_payments": EDGE["order_payments"] + "\n,1,voucher,1,5.00\n,1,voucher,1,5.00\n,1,voucher,1,6.00\no9,1,voucher,1,6.00",
    })
    orders, read = counted(spark, raw["shop_orders"])
    t = tables_from_raw({**raw, "shop_orders": orders})
    load = MonthlyLoad(spark, scratch)
    got = {r["table"]: r["rows"] for r in load.run(t).collect()}
    assert got == {"customers": 7, "orders": 8, "order_items": 4, "payments": 11, "reviews": 4, "products": 3, "sellers": 3}
    assert read.value == raw["shop_orders"].count()
    attempts = load.committed().count()
    load.run(t)
    assert load.committed().count() == attempts


def test_payment_counts_once_its_order_is_delivered(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = read_raw_tables(spark, root)
    read_raw_table(spark, root, "order_payments").write.parquet(f"{scratch}/in")
    where = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    waiting = raw["shop_orders"].withColumn("order_status", F.lit("shipped"))
    before = tables_from_raw({**raw, "shop_orders": waiting})
    assert stream_monthly_revenue(spark, where[0], before, *where[1:]).count() == 0
    now = load_tables(spark, root)
    assert sorted(stream_monthly_revenue(spark, where[0], now, *where[1:]).collect()) == sorted(R.monthly_revenue(now).collect())


def test_either_spelling_and_no_missing_column(spark, data_dir, scratch):
    products = read_raw_table(spark, f"{data_dir}/sf0.001", "products")
    products.withColumnRenamed("product_name_lenght", "product_name_length").write.parquet(f"{scratch}/a/products.parquet")
    assert _rows(read_raw_table(spark, f"{scratch}/a", "products")) == _rows(products)
    products.drop("product_weight_g").write.parquet(f"{scratch}/b/products.parquet")
    with pytest.raises(ValueError, match="product_weight_g"):
        read_raw_table(spark, f"{scratch}/b", "products")


def test_strict_text(spark):
    texts = spark.createDataFrame([("2022-01-01\n",), ("2022-01-01",)], "t string")
    assert [r[0] is None for r in texts.select(parse_timestamp(F.col("t"))).collect()] == [True, False]
    money = spark.createDataFrame([("1.500",), (".5",)], "t string")
    assert [str(r[0]) for r in money.select(to_money(F.col("t"))).collect()] == ["1.50", "0.50"]
    with pytest.raises(Exception, match="invalid money"):
        spark.createDataFrame([("1.005",)], "t string").select(to_money(F.col("t"))).collect()


def test_shares_are_not_rounded(spark):
    third = spark.createDataFrame([(1, 3)], "a int, b int").select(share(F.col("a"), F.col("b"))).first()[0]
    assert abs(third - 100 / 3) < 1e-12


def test_backslash_in_a_search_matches_itself(spark, data_dir):
    assert E.entity_search(load_tables(spark, f"{data_dir}/sf0.001"), "a\\b").count() == 0
