"""Column helpers: timestamp text, strict money, exact rounding and title case."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopgauge.functions import exact_mean, parse_timestamp, title_case, to_money
from shopgauge.functions.text import brl_money_text


def test_parse_timestamp_accepts_only_real_dates(spark):
    # Made-up timestamp texts, including deliberately broken ones.
    texts = ["2022-03-04 10:11:12", "2022-03-04", "", "   ", "not a date", "2022-02-30 00:00:00",
             "2021-13-01 10:00:00", "00/00/0000", "N/A", None, " 2022-03-04 10:11:12", "2022-03-04T10:11:12"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got[0] == dt.datetime(2022, 3, 4, 10, 11, 12)
    assert got[1] == dt.datetime(2022, 3, 4)
    assert got[2:] == [None] * (len(texts) - 2)


def test_money_is_exact_and_strict(spark):
    df = spark.createDataFrame([("58.9",), ("129.99",), ("15.0",), (None,)], "s string")
    got = [r[0] for r in df.select(to_money(F.col("s"))).collect()]
    assert got == [Decimal("58.90"), Decimal("129.99"), Decimal("15.00"), None]
    bad = spark.createDataFrame([("12,5",)], "s string")
    with pytest.raises(Exception):
        bad.select(to_money(F.col("s"))).collect()


def test_mean_rounds_from_exact_values(spark):
    # 100.00 over 20,001 rows is 0.004999...; rounding an intermediate 6-place value would give 0.01.
    rows = [(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000
    df = spark.createDataFrame(rows, "v decimal(18,2)")
    assert df.agg(exact_mean(F.col("v"))).first()[0] == Decimal("0.00")
    half = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "v decimal(18,2)")
    assert half.agg(exact_mean(F.col("v"))).first()[0] == Decimal("1.01")


def test_title_case_like_python(spark):
    cities = ["mogi-guacu", "santa barbara d'oeste", "SÃO PAULO", "rio de janeiro ", "3rd street", None]
    df = spark.createDataFrame([(c,) for c in cities], "c string")
    got = [r[0] for r in df.select(title_case(F.col("c"))).collect()]
    assert got == [c.title() if c is not None else None for c in cities]


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("0.00"),)], "m decimal(18,2)")
    assert [r[0] for r in df.select(brl_money_text(F.col("m"))).collect()] == ["R$1,234.50", "R$0.00"]


def test_segment_rules_over_all_score_triples(spark):
    from shopgauge.model import SEGMENT_ORDER
    from shopgauge.plans.customers import segment_of

    triples = spark.createDataFrame(
        [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)], "r int, f int, m int"
    )
    counts = {
        row[0]: row[1]
        for row in triples.select(segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count().collect()
    }
    assert [counts[s] for s in SEGMENT_ORDER] == [8, 19, 20, 18, 8, 52]
