"""Month-by-month loading with per-batch commits, resume and idempotent replay.

Batches are calendar months of order purchase time, oldest first. A batch
holds its orders and the items, payments, reviews and customer records that
refer to them; products and sellers come with the first batch whose items need
them. Rows with no purchase time, or that match no order, load in a final
batch.

Every key therefore belongs to exactly one batch: the first month that needs
it. Merging a batch by key ("an incoming row replaces the stored row with the
same key") only ever touches that batch's own rows, so the merge is done once
while staging, and loading a batch writes its merged rows as a new attempt
folder and then commits it. Readers take, per batch, the
newest committed attempt; the union over batches is the stored table.
Stopping after any batch and running again continues with the first
uncommitted batch, and replaying a batch writes the same rows again.

The batch assignment is computed once for all tables and staged partitioned by
batch, so each batch reads only its own partition.

A later export is merged the same way: its rows replace stored rows of the same
key, all others stay, and batches are assigned anew, because a changed purchase
time can move an order to another month. Only batches whose rows differ from
what is stored are loaded. An export that was already loaded changes nothing.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopgauge.model import Tables
from shopgauge.session import stored
from shopgauge.sources.snapshot import new_snapshot_id

FINAL_BATCH = "final"
BATCH = "batch"

# Stored table -> merge key.
MERGE_KEYS = {
    "customers": ("customer_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}
LOAD_ORDER = ("customers", "products", "sellers", "orders", "order_items", "payments", "reviews")


def _first_batch(df: DataFrame, key: str, batches: DataFrame, batch_key: str) -> DataFrame:
    firsts = batches.groupBy(F.col(batch_key).alias(key)).agg(F.min(BATCH).alias(BATCH))
    return df.join(firsts, key, "left").withColumn(BATCH, F.coalesce(F.col(BATCH), F.lit(FINAL_BATCH)))


def assign_batches(t: Tables) -> dict[str, DataFrame]:
    """Every loaded row with the batch it belongs to ('YYYY-MM' or 'final')."""
    month = F.date_format(F.col("order_purchase_timestamp"), "yyyy-MM")
    orders = t.orders.withColumn(BATCH, F.coalesce(month, F.lit(FINAL_BATCH)))
    order_batch = orders.select("order_id", BATCH)
    items = _first_batch(t.order_items, "order_id", order_batch, "order_id")
    return {
        "orders": orders,
        "order_items": items,
        "payments": _first_batch(t.payments, "order_id", order_batch, "order_id"),
        "reviews": _first_batch(t.reviews, "order_id", order_batch, "order_id"),
        "customers": _first_batch(t.customers, "customer_id", orders.select("customer_id", BATCH), "customer_id"),
        "products": _first_batch(t.products, "product_id", items.select("product_id", BATCH), "product_id"),
        "sellers": _first_batch(t.sellers, "seller_id", items.select("seller_id", BATCH), "seller_id"),
    }


def merge_by_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per (batch, key): the largest row, so replays pick the same one.

    Rows with a null key part never match another row and all stay.
    """
    cols = [c for c in rows.columns if c != BATCH]
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    keyed = rows.where(~null_key)
    merged = keyed.groupBy(BATCH, *key).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_row"))
    return merged.select(BATCH, "_row.*").unionByName(rows.where(null_key).select(BATCH, *cols))


def _summary(columns: list[str]) -> list:
    """A count of rows and a digest of them that doesn't depend on their order."""
    digest = F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(digest, F.lit("0")).alias("digest")]


def _stored_export(t: Tables) -> tuple[SimpleNamespace, str]:
    """The export's tables, each cleaned and stored once, and a digest that tells it from another by its rows."""
    tables, parts = {}, []
    for name in MERGE_KEYS:
        df, seen = getattr(t, name), Observation()
        tables[name] = stored(df.observe(seen, *_summary(df.columns)), f"export-{name}")
        parts.append(f"{name}:{seen.get['rows']}:{seen.get['digest']}")
    return SimpleNamespace(**tables), ";".join(sorted(parts))


class MonthlyLoad:
    """Stored tables under ``root`` loaded batch by batch with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def staging_path(self, staging: str, table: str) -> str:
        return f"{self.root}/staging/{staging}/{table}"

    def attempt_path(self, table: str, batch: str, attempt: str) -> str:
        return f"{self.root}/tables/{table}/{BATCH}={batch}/attempt={attempt}"

    def _log(self, path: str, schema: str) -> DataFrame:
        # A failed read would also be reported to every observer of the session, so look first.
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(folder):
            return self.spark.read.schema(schema).json(path)
        return self.spark.createDataFrame([], schema)

    def committed(self) -> DataFrame:
        """(table, rows, digest, batch, attempt) of every committed batch attempt."""
        return self._log(self.commits_path, "table string, rows bigint, digest string, batch string, attempt string")

    def _latest_staging(self) -> list:
        """The rows of the newest staging's marker: what each of its batches holds."""
        schema = "staging string, export string, table string, batch string, rows bigint, digest string"
        rows = self._log(f"{self.root}/staged", schema).collect()
        newest = max((r["staging"] for r in rows), default=None)
        return [r for r in rows if r["staging"] == newest]

    def _merged(self, t: SimpleNamespace) -> SimpleNamespace:
        """The tables of ``t`` and the stored rows that none of theirs replaces."""
        merged = {}
        for name, key in MERGE_KEYS.items():
            rows = getattr(t, name)
            if self._attempts(name):
                kept = self.table(name).join(rows.select(*key).distinct(), list(key), "left_anti")
                rows = rows.unionByName(kept).distinct()
            merged[name] = rows
        return SimpleNamespace(**merged)

    def _stage_export(self, t: SimpleNamespace, export: str) -> None:
        """Stage every table's rows partitioned by batch, with a marker written last.

        An interrupted staging is redone in a new folder.
        """
        staging, held = new_snapshot_id(), None
        for name, df in assign_batches(self._merged(t)).items():
            # Merging by key happens here, once per table: every key lives in one batch.
            path = self.staging_path(staging, name)
            merge_by_key(df, MERGE_KEYS[name]).write.mode("errorifexists").partitionBy(BATCH).parquet(path)
            staged = self.spark.read.parquet(path)
            b = staged.groupBy(F.col(BATCH).cast("string").alias(BATCH)).agg(*_summary(staged.drop(BATCH).columns))
            b = b.select(F.lit(name).alias("table"), BATCH, "rows", "digest")
            held = b if held is None else held.unionByName(b)
        held = stored(held, "held-batches")  # compared several times below, but the staged rows are read only here
        loaded = self.current_attempts().where("rows > 0").select("table", BATCH, "rows", "digest")
        changed = held.exceptAll(loaded).union(loaded.exceptAll(held)).select(BATCH).distinct()
        emptied = changed.join(held, BATCH, "left_anti").select(F.lit("orders").alias("table"), BATCH, F.lit(0).alias("rows"), F.lit("0").alias("digest"))
        loads = held.join(changed, BATCH, "left_semi").select("table", BATCH, "rows", "digest").unionByName(emptied)
        if loads.isEmpty():
            loads = self.spark.createDataFrame([(None, None, 0, "0")], "table string, batch string, rows bigint, digest string")
        marker = loads.select(F.lit(staging).alias("staging"), F.lit(export).alias("export"), "*")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/staged/staging={staging}")

    def stage(self, t: Tables) -> tuple[str, list[str]]:
        """Stage ``t`` unless it is the export staged last.

        Returns the staging id and the batches it loads, in load order.
        """
        tables, export = _stored_export(t)
        rows = self._latest_staging()
        if not rows or rows[0]["export"] != export:
            self._stage_export(tables, export)
        return self._use_latest()

    def _use_latest(self) -> tuple[str, list[str]]:
        rows = self._latest_staging()
        self._staged = {(r["table"], r[BATCH]): (r["rows"], r["digest"]) for r in rows if r[BATCH]}
        batches = sorted({b for _, b in self._staged}, key=lambda b: (b == FINAL_BATCH, b))
        return (rows[0]["staging"] if rows else ""), batches

    def _schema(self, staging: str, name: str):
        cache = self.__dict__.setdefault("_schemas", {})
        if (staging, name) not in cache:
            staged = self.spark.read.parquet(self.staging_path(staging, name))
            cache[(staging, name)] = staged.drop(BATCH).schema
        return cache[(staging, name)]

    def _write_table(self, staging: str, name: str, batch: str, attempt: str) -> tuple[str, int]:
        # Read only this batch's partition folder, with the staged schema.
        folder = f"{self.staging_path(staging, name)}/{BATCH}={batch}"
        rows = self.spark.read.schema(self._schema(staging, name)).parquet(folder)
        observed = Observation(f"{name}-{batch}-{attempt}")
        merged = rows.observe(observed, F.count(F.lit(1)).alias("rows"))
        merged.write.mode("errorifexists").parquet(self.attempt_path(name, batch, attempt))
        return name, int(observed.get["rows"])

    def load_batch(self, staging: str, batch: str) -> None:
        """Merge one staged batch into the stored tables and commit it.

        The batch's tables are written concurrently as separate Spark jobs; the
        commit record, with the rows each write observed, is written last.
        """
        attempt = new_snapshot_id()
        names = [n for n in LOAD_ORDER if self._staged.get((n, batch), (0,))[0] > 0]
        for n in names:
            self._schema(staging, n)
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            written = list(pool.map(lambda n: self._write_table(staging, n, batch, attempt), names))
        log = [(name, rows, self._staged[name, batch][1]) for name, rows in written] or [("orders", 0, "0")]
        self.spark.createDataFrame(log, "table string, rows bigint, digest string").coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{self.commits_path}/{BATCH}={batch}/attempt={attempt}")

    def _load_staged(self, most: float) -> int:
        """Load at most ``most`` batches of the newest staging that it hasn't committed yet."""
        staging, batches = self._use_latest()
        done = {r[0] for r in self.committed().where(F.col("attempt") > staging).select(BATCH).distinct().collect()}
        left = [b for b in batches if b not in done]
        left = left if most == math.inf else left[: int(most)]
        for batch in left:
            self.load_batch(staging, batch)
        return len(left)

    def run(self, t: Tables, stop_after: int | None = None) -> DataFrame:
        """Load an export's batches in order, at most ``stop_after`` of them.

        Batches left over from an earlier export that was stopped come first.
        """
        most = math.inf if stop_after is None else stop_after
        most -= self._load_staged(most)
        if most > 0:
            self.stage(t)
            self._load_staged(most)
        return self.row_counts()

    def current_attempts(self) -> DataFrame:
        c = self.committed()
        newest = c.groupBy(BATCH).agg(F.max("attempt").alias("attempt"))
        return c.join(newest, [BATCH, "attempt"], "left_semi")

    def row_counts(self) -> DataFrame:
        """(table, rows) now stored, summed over the newest committed attempt of every batch."""
        return self.current_attempts().groupBy("table").agg(F.sum("rows").cast("bigint").alias("rows"))

    def _attempts(self, name: str) -> list[str]:
        found = self.current_attempts().where((F.col("table") == F.lit(name)) & (F.col("rows") > 0)).collect()
        return [self.attempt_path(name, r[BATCH], r["attempt"]) for r in found]

    def table(self, name: str) -> DataFrame:
        """The stored table: the union of every batch's newest committed attempt."""
        attempts = self._attempts(name)
        if not attempts:
            raise KeyError(f"no committed batches for {name!r} under {self.root}")
        return self.spark.read.parquet(*attempts)
