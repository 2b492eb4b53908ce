"""Cleaning operators the load job applies, in order: dedup, parse, cast, fill."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.numeric import to_money
from shopgauge.functions.temporal import parse_timestamp
from shopgauge.session import stored

_HASH = "_row_hash"


def drop_duplicate_rows(df: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Collapse rows equal in every column (nulls equal nulls) to one.

    Rows sharing a key but differing anywhere all stay. When ``cluster_by`` is
    given the rows are first hash-partitioned on that column; the whole-row
    dedup then runs inside those partitions (a partitioning on a subset of the
    grouping columns already satisfies it), and later joins on the same column
    reuse the partitioning instead of shuffling again.
    """
    if cluster_by is not None:
        df = df.repartition(F.col(cluster_by))
    return df.dropDuplicates()


def drop_rare_duplicates(df: DataFrame) -> DataFrame:
    """The rows of ``drop_duplicate_rows``, found without moving those that have no copy.

    Only a hash of each row is shuffled. Rows whose hash occurs once stay where they are; the others are compared
    whole. This suits jobs that store the result; if most rows have copies, it saves nothing. ``df`` is read
    several times. Needs a checkpoint folder.
    """
    hashed = df.withColumn(_HASH, F.xxhash64(*df.columns))
    shared = stored(hashed.groupBy(_HASH).agg(F.count("*").alias("_rows")).where("_rows > 1").select(_HASH), "shared-hashes")
    alone = hashed.join(shared, _HASH, "left_anti")
    return alone.unionByName(hashed.join(shared, _HASH, "left_semi").dropDuplicates()).drop(_HASH)


def coerce_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse timestamp text columns to timestamp_ntz; invalid or blank text becomes null."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(F.col(c)) for c in cols}) if cols else df


def cast_money(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strictly convert money text columns to decimal(18,2); bad text fails the job."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: to_money(F.col(c), c) for c in cols}) if cols else df


def fill_constants(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls (only nulls; blank text stays) with fixed defaults."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.fillna(present) if present else df


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns that are present; either spelling of a column is accepted."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df
