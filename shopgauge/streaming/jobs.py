"""Streaming versions of the load and of three reports.

All read Parquet files as they land in a folder, keep their progress in
a checkpoint folder on shared storage and so resume after a stop or a lost
executor without losing or repeating rows. Exact copies are dropped across the
whole stream with Spark's streaming deduplication; no watermark is set, because
copies and late rows may arrive at any time and must still count. That state
grows with the number of distinct rows, so large deployments should run with
the RocksDB state store provider.

Result tables are kept as a log of complete results, one folder per
micro-batch epoch; readers take the newest epoch. A replayed epoch replaces its
folder. Revenue keeps the streamed payments instead and joins them to the orders
as they are when it is read, since an order may arrive or be delivered after its payment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.functions.numeric import ratio, round2, to_money
from shopgauge.functions.temporal import month_start, parse_timestamp
from shopgauge.model import DELIVERED, TIMESTAMP_COLUMNS, Tables
from shopgauge.sources.snapshot import SnapshotStore
from shopgauge.sources.tables import raw_schema


def _source(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    """Files landing in ``folder``, read with the raw export's declared schema."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_order_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every distinct raw order row, timestamps parsed, to a stored orders table.

    Processes what has landed in ``source`` and stops (an available-now
    trigger); running it again later picks up only new files.
    """
    parsed = (
        _source(spark, source, "shop_orders", max_files_per_trigger)
        .dropDuplicates()
        .withColumns({c: parse_timestamp(F.col(c)) for c in TIMESTAMP_COLUMNS["shop_orders"]})
    )
    query = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    _run(query)
    return spark.read.schema(parsed.schema).parquet(target)


def _complete_result_log(
    aggregated: DataFrame, target: str, checkpoint: str, report: Callable[[DataFrame], DataFrame] = lambda result: result
) -> None:
    """Store ``report`` of the complete aggregates after every micro-batch."""

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        report(batch).write.mode("overwrite").parquet(f"{target}/epoch={epoch}")

    query = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def latest_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result written by a streaming report."""
    log = spark.read.parquet(target)
    newest = log.agg(F.max("epoch").alias("epoch"))
    return log.join(newest, "epoch", "left_semi").drop("epoch")


def stream_monthly_revenue(
    spark: SparkSession,
    payments_source: str,
    t: Tables,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered revenue by purchase month, kept current as payment rows stream in.

    Distinct payments are appended under ``target``. Each run then joins all of them to the
    delivered orders of ``t`` that have a customer record, so late payments count, and so
    do payments of orders that were delivered later. The result replaces the stored one, which
    ``stored_monthly_revenue`` reads.
    """
    collected = f"{target}/payments"
    payments = (
        _source(spark, payments_source, "order_payments", max_files_per_trigger)
        .dropDuplicates()
        .select("order_id", to_money(F.col("payment_value"), "payment_value").alias("payment_value"))
    )
    query = (
        payments.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(collected)
    )
    _run(query)
    orders = (
        t.orders.where(
            (F.col("order_status") == F.lit(DELIVERED)) & F.col("order_purchase_timestamp").isNotNull()
        )
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
        .select("order_id", month_start(F.col("order_purchase_timestamp")).alias("month"))
    )
    paid = spark.read.schema(payments.schema).parquet(collected).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    revenue = paid.join(orders, "order_id").groupBy("month").agg(round2(F.sum("paid")).alias("revenue"))
    SnapshotStore(spark, f"{target}/revenue").write({"monthly_revenue": revenue})
    return stored_monthly_revenue(spark, target)


def stored_monthly_revenue(spark: SparkSession, target: str) -> DataFrame:
    """The revenue by month that the last finished run under ``target`` stored."""
    return SnapshotStore(spark, f"{target}/revenue").table("monthly_revenue").orderBy("month")


def stream_daily_review_scores(
    spark: SparkSession,
    reviews_source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reviews and mean score per creation day, kept current as reviews stream in.

    Re-exported reviews with a later answer time are different rows and count.
    """
    reviews = (
        _source(spark, reviews_source, "order_reviews", max_files_per_trigger)
        .dropDuplicates()
        .select(parse_timestamp(F.col("review_creation_date")).cast("date").alias("day"), "review_score")
        .where(F.col("day").isNotNull())
    )
    daily = reviews.groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("review_score").cast("decimal(20,0)")).alias("score_sum"),
        F.count("review_score").alias("scores"),
    )
    _complete_result_log(daily, target, checkpoint)
    return (
        latest_result(spark, target)
        .select(
            "day",
            F.col("reviews").cast("bigint"),
            round2(ratio(F.col("score_sum"), F.col("scores"))).alias("average_score"),
        )
        .orderBy("day")
    )


def stream_order_status(
    spark: SparkSession,
    orders_source: str,
    later_source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Orders in each status and their earliest purchase time, kept current as orders arrive and change.

    An order's version in ``later_source`` replaces the one in ``orders_source``, whichever
    arrives first. The state is one row for each order, its current version, so copies and late rows
    change nothing, and an order that moves on leaves its old status.
    """
    sources = [orders_source, later_source]
    arrived = [
        _source(spark, folder, "shop_orders", max_files_per_trigger).select(
            "order_id", F.struct(F.lit(version).alias("version"), "order_status", parse_timestamp(F.col("order_purchase_timestamp")).alias("purchase")).alias("order")
        )
        for version, folder in enumerate(sources)
    ]
    current = arrived[0].union(arrived[1]).groupBy("order_id").agg(F.max("order").alias("order"))

    def by_status(orders: DataFrame) -> DataFrame:
        return orders.groupBy("order.order_status").agg(F.count("*").alias("orders"), F.min("order.purchase").alias("oldest_purchase"))

    _complete_result_log(current, target, checkpoint, by_status)
    return latest_result(spark, target)
