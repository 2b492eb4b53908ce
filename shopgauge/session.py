"""Spark session settings the jobs are designed for, and the shared work folder.

The jobs never depend on the session time zone (all times are timestamp_ntz)
or on ANSI mode. They do benefit from adaptive execution, which coalesces
small shuffle partitions and splits skewed join partitions at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

#: For stored tables. Ids of random digits shrink by half, which faster codecs leave as they are.
COMPRESSION = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for running the jobs locally; clusters bring their own settings."""
    builder = SparkSession.builder.master(master).appName("shopgauge")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir``; jobs that need durable state refuse to
    run without it rather than fall back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs with durable state need a shared folder")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/shopgauge-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the shared work folder and returns it as read from there.

    Like a checkpoint, this runs ``df`` once and fixes its rows. But the rows are stored in compressed columns, of
    which later steps read only those they need, and Spark knows their size, so that it can copy a small table to
    every task instead of moving the large one it is joined with.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
