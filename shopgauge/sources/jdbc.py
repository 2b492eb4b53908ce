"""Move stored tables to and from a relational database over JDBC.

Reads are split into parallel range scans on a numeric or date column so a
large table never comes through one connection; writes use batched inserts
from every partition. The database driver jar must be on the cluster's class
path, and the target tables' keys and constraints stay the database's job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read one table; with a partition column the read runs as parallel range scans."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "append",
    batch_size: int = 10_000,
    max_connections: int | None = 32,
) -> None:
    """Insert a DataFrame into a table in batches, limiting concurrent connections."""
    if max_connections is not None and df.rdd.getNumPartitions() > max_connections:
        df = df.coalesce(max_connections)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def write_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str], order) -> None:
    """Insert several tables, parents before children, so foreign keys hold on insert."""
    for name in order:
        write_table(tables[name], url, name, properties)
