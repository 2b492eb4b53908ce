"""Streaming reports resume from their checkpoints and end equal to the batch reports."""

from pyspark.sql import functions as F

from shopgauge.plans import reports as R
from shopgauge.sources.tables import load_tables, read_raw_table
from shopgauge.streaming.jobs import stored_monthly_revenue, stream_daily_review_scores, stream_monthly_revenue


def test_revenue_stream_restart_counts_late_payments(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    payments = read_raw_table(spark, root, "order_payments")
    t = load_tables(spark, root)
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    early = payments.where(F.xxhash64("order_id", "payment_sequential") % 3 != 0)
    late = payments.where(F.xxhash64("order_id", "payment_sequential") % 3 == 0)
    early.repartition(3).write.mode("append").parquet(landing)
    first = stream_monthly_revenue(spark, landing, t, target, ckpt).collect()
    # The late third arrives after a stop, together with copies of rows already seen.
    late.unionByName(early.limit(20)).repartition(2).write.mode("append").parquet(landing)
    final = stream_monthly_revenue(spark, landing, t, target, ckpt).collect()
    assert sorted(final) == sorted(R.monthly_revenue(t).collect())
    assert stored_monthly_revenue(spark, target).collect() == final
    assert sum(r["revenue"] for r in first) <= sum(r["revenue"] for r in final)


def test_review_stream_counts_every_distinct_row(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    reviews = read_raw_table(spark, root, "order_reviews")
    landing = f"{scratch}/in"
    reviews.repartition(3).write.parquet(landing)
    reviews.limit(50).write.mode("append").parquet(landing)
    got = stream_daily_review_scores(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")
    distinct_days = reviews.dropDuplicates().where(F.col("review_creation_date").rlike(r"^\d{4}-\d{2}-\d{2}"))
    assert got.agg(F.sum("reviews")).first()[0] <= distinct_days.count()
    assert got.agg(F.sum("reviews")).first()[0] == (
        reviews.dropDuplicates()
        .where(F.to_date(F.col("review_creation_date").try_cast("timestamp_ntz")).isNotNull()
               & F.col("review_creation_date").rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"))
        .count()
    )
