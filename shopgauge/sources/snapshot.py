"""A Parquet snapshot store: replace a set of tables at once, never in place.

Each write goes to a fresh snapshot folder; only after every table is written
is a commit record appended to the store's commit log. Readers resolve a
table through the newest commit that contains it, so they see either the old
tables or the new ones, never a mix, and a failed write leaves nothing
visible. Nothing is ever deleted or overwritten: older snapshots stay on disk
until an operator prunes them.

Layout under the store root::

    snapshots/<snapshot_id>/<table>/part-*.parquet
    commits/snapshot_id=<snapshot_id>/part-*.json   (table, rows per table)
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopgauge.session import COMPRESSION


@dataclass(frozen=True)
class TableLayout:
    """How a stored table is laid out: derived partition columns and clustering.

    ``derived`` adds columns (name -> expression) before writing, for example a
    purchase month to partition on; ``cluster_by`` range-partitions and sorts
    the rows inside each partition folder, so Parquet min/max statistics let
    key lookups skip most row groups.
    """

    derived: tuple[tuple[str, Column], ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        for name, expr in self.derived:
            df = df.withColumn(name, expr)
        if self.cluster_by:
            keys = [*self.partition_by, *self.cluster_by]
            df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        return df


def new_snapshot_id() -> str:
    """A sortable, unique snapshot id: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    """Tables stored as committed Parquet snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def snapshot_path(self, snapshot_id: str, table: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}/{table}"

    def write(
        self,
        tables: Mapping[str, DataFrame],
        parallel: int = 4,
        layouts: Mapping[str, "TableLayout"] | None = None,
    ) -> str:
        """Write the tables as one snapshot and commit it; returns the snapshot id.

        Tables are written as concurrent Spark jobs (up to ``parallel`` at a
        time) and their rows are counted while they are written. The commit
        record, with those counts, is written only after every table is
        complete.
        """
        snapshot_id = new_snapshot_id()

        layouts = layouts or {}

        def write_one(name: str) -> tuple[str, int]:
            observed = Observation(f"snapshot-{snapshot_id}-{name}")
            layout = layouts.get(name)
            arranged = layout.arrange(tables[name]) if layout else tables[name]
            # Observe above any range partitioning, whose sampling job would count rows again.
            writer = arranged.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
            if layout and layout.partition_by:
                writer = writer.partitionBy(*layout.partition_by)
            writer.parquet(self.snapshot_path(snapshot_id, name), compression=COMPRESSION)
            return name, int(observed.get["rows"])

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            written = list(pool.map(write_one, list(tables)))
        (
            self.spark.createDataFrame(written, "table string, rows bigint")
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.commits_path}/snapshot_id={snapshot_id}")
        )
        return snapshot_id

    def commits(self) -> DataFrame:
        """The commit log: snapshot_id, table, rows for every committed table."""
        return self.spark.read.schema("table string, rows bigint, snapshot_id string").json(self.commits_path)

    def current(self) -> DataFrame:
        """Per table, the newest committed snapshot holding it, with its stored rows."""
        c = self.commits()
        newest = c.groupBy("table").agg(F.max("snapshot_id").alias("snapshot_id"))
        return c.join(newest, ["table", "snapshot_id"], "inner").select("table", "rows", "snapshot_id")

    def snapshot_rows(self, snapshot_id: str) -> DataFrame:
        """The (table, rows) commit record of one snapshot."""
        return self.commits().where(F.col("snapshot_id") == F.lit(snapshot_id)).select("table", "rows")

    def table(self, name: str) -> DataFrame:
        """Read the current version of a stored table."""
        row = self.current().where(F.col("table") == F.lit(name)).select("snapshot_id").first()
        if row is None:
            raise KeyError(f"no committed table {name!r} under {self.root}")
        return self.spark.read.parquet(self.snapshot_path(row[0], name))


# Stored table name -> field of the loaded dataset.
DATASET_FIELDS = {
    "customers": "customers",
    "orders": "orders",
    "order_items": "order_items",
    "payments": "payments",
    "reviews": "reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "product_category_name_translation": "translation",
}


def load_snapshot_tables(spark: SparkSession, root: str):
    """The loaded dataset read from a snapshot store's current tables.

    Stored tables are already deduplicated, typed and filled, so reports run
    on them without the per-query dedup shuffles of the raw path. The
    generated payment_id is left out so payments have the loaded shape.
    Tables are read on first use.
    """
    from shopgauge.model import Tables

    store = SnapshotStore(spark, root)
    # One small read of the commit log resolves every table (at most one row per table).
    current = {r["table"]: r["snapshot_id"] for r in store.current().select("table", "snapshot_id").collect()}

    def reader(stored: str):
        def read() -> DataFrame:
            if stored not in current:
                raise KeyError(f"no committed table {stored!r} under {root}")
            df = spark.read.parquet(store.snapshot_path(current[stored], stored))
            return df.drop("payment_id") if stored == "payments" else df

        return read

    return Tables(**{field: reader(stored) for stored, field in DATASET_FIELDS.items()})
