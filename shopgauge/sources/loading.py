"""The load job: raw exports -> profile -> clean -> validate -> one committed snapshot.

Order matters and follows the business rules: profile the raw data first;
then for the six cleaned tables drop exact duplicate rows, parse timestamps,
fill text defaults, impute product measures with exact medians and cast money
strictly; sellers, geolocation (copies kept) and the category lookup are
stored as received. The stored schema's constraints are checked on the
cleaned tables before anything is written: any violation fails the job and
nothing becomes visible.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.model import CLEANED_RAW_TABLES, CLUSTER_KEYS, FOREIGN_KEYS, RAW_TABLES, STORED_NAMES
from shopgauge.operators import quality as Q
from shopgauge.operators.cleaning import drop_duplicate_rows, drop_rare_duplicates
from shopgauge.operators.quarantine import REASON, flag_rows, kept_rows, row_key
from shopgauge.functions.temporal import month_start
from shopgauge.session import stored
from shopgauge.sources.snapshot import SnapshotStore, TableLayout
from shopgauge.sources.tables import clean_table, conform_types

# Parents before children, so a relational target could enforce its keys on insert.
WRITE_ORDER = (
    "customers",
    "products",
    "sellers",
    "orders",
    "order_items",
    "payments",
    "reviews",
    "geolocation",
    "product_category_name_translation",
)


def stored_layouts() -> dict[str, TableLayout]:
    """Orders partitioned by purchase month (date filters prune whole months);
    every large table clustered on its join key."""
    return {
        "orders": TableLayout(
            derived=(("purchase_month", month_start(F.col("order_purchase_timestamp"))),),
            partition_by=("purchase_month",),
            cluster_by=("order_id",),
        ),
        "order_items": TableLayout(cluster_by=("order_id",)),
        "payments": TableLayout(cluster_by=("order_id",)),
        "reviews": TableLayout(cluster_by=("order_id",)),
        "customers": TableLayout(cluster_by=("customer_id",)),
        "products": TableLayout(cluster_by=("product_id",)),
    }


class ConstraintViolation(RuntimeError):
    """Raised when cleaned tables break a declared constraint; nothing was written."""

    def __init__(self, violations: list[tuple]):
        self.violations = violations
        shown = "; ".join(" ".join(str(v) for v in row) for row in violations[:20])
        super().__init__(f"{len(violations)} constraint checks failed: {shown}")


def deduplicated(raw: Mapping[str, DataFrame], store: bool = False) -> dict[str, DataFrame]:
    """The six cleaned tables after whole-row dedup only, keyed by raw name. ``store`` is as in ``clean_table``."""
    if store:
        return {name: drop_rare_duplicates(raw[name]) for name in CLEANED_RAW_TABLES}
    return {name: drop_duplicate_rows(raw[name], CLUSTER_KEYS.get(name)) for name in CLEANED_RAW_TABLES}


def stored_tables(
    raw: Mapping[str, DataFrame], impute: bool = True, payment_ids: bool = True, **ranking
) -> dict[str, DataFrame]:
    """The nine tables as the snapshot stores them, keyed by stored name.

    ``impute`` fills null product measures with each column's exact median;
    ``payment_ids`` gives payments their generated payment_id. Both rank rows,
    so leave out what isn't needed.
    """
    out: dict[str, DataFrame] = {}
    for name in RAW_TABLES:
        if name in CLEANED_RAW_TABLES:
            df = clean_table(name, raw[name], store=True)
        elif name == "category_translation":
            df = raw[name]
        else:
            df = conform_types(name, raw[name])
        out[STORED_NAMES[name]] = df
    if impute:
        out["products"] = stored(out["products"], "clean-products")  # the medians read them several times
        medians = Q.median_report(out["products"], **ranking).select("column", "median").collect()
        out["products"] = Q.impute_medians(out["products"], {r["column"]: r["median"] for r in medians})
    if payment_ids:
        # The count only sets the number of sorted ranges, so copies may be counted, too.
        rows = raw["order_payments"].count()
        out["payments"] = Q.add_payment_ids(out["payments"], **{"total_rows": rows} | ranking)
    return out


def validation_report(stored: Mapping[str, DataFrame]) -> DataFrame:
    """table, columns, rule and violations of every declared constraint, unbroken ones included."""
    checks = Q.check_columns(stored).select("table", F.col("column").alias("columns"), "rule", "violations")
    keys = Q.check_primary_keys(stored)
    for rule, violations in (("unique_key", "duplicated_keys"), ("key_not_null", "null_keys")):
        checks = checks.unionByName(
            keys.select("table", F.col("key_columns").alias("columns"), F.lit(rule).alias("rule"), F.col(violations).alias("violations"))
        )
    children = F.create_map(*(F.lit(x) for name, child, column, *_ in FOREIGN_KEYS for x in (name, f"{child}.{column}")))
    child = F.split(children[F.col("constraint")], r"\.")
    return checks.unionByName(
        Q.check_foreign_keys(stored).select(child[0].alias("table"), child[1].alias("columns"), F.col("constraint").alias("rule"), F.col("orphans").alias("violations"))
    )


def snapshot_load(spark: SparkSession, raw: Mapping[str, DataFrame], target: str, **ranking) -> DataFrame:
    """Profile, clean and validate the raw tables, then write them as one snapshot.

    Returns (table, rows) per stored table. Raises ConstraintViolation, having
    written nothing, when any check fails. A rerun writes a new snapshot that
    replaces the previous one for readers; it never adds rows to it.
    """
    store = SnapshotStore(spark, target)
    profile = Q.table_profile(raw)
    profile.cache()
    profile.count()
    # Stored once, so that the rows written are the very rows checked.
    tables = {name: stored(df, f"load-{name}") for name, df in stored_tables(raw, **ranking).items()}
    failures = validation_report(tables).where(F.col("violations") > 0).collect()
    if failures:
        profile.unpersist()
        raise ConstraintViolation([tuple(r) for r in failures])
    ordered = {name: tables[name] for name in WRITE_ORDER}
    ordered["raw_profile"] = profile
    snapshot_id = store.write(ordered, layouts=stored_layouts())
    profile.unpersist()
    return store.snapshot_rows(snapshot_id).where(F.col("table") != "raw_profile")


#: Tables of rows set aside are stored under the table's name after this.
SET_ASIDE = "set_aside_"


def quarantine_load(spark: SparkSession, raw: Mapping[str, DataFrame], target: str, **ranking) -> DataFrame:
    """Load the raw tables although some rows break declared constraints.

    Those rows are set aside; the others are stored like those of ``snapshot_load``. One commit
    holds both, the rows set aside with all their columns and the reason, so a rerun replaces both.
    Returns table, row_key and reason of every row set aside.
    """
    flagged = flag_rows(stored_tables(raw, **ranking))
    tables = {name: kept_rows(flagged[name]) for name in WRITE_ORDER}
    tables |= {f"{SET_ASIDE}{name}": flagged[name].where(F.col(REASON).isNotNull()) for name in WRITE_ORDER}
    store = SnapshotStore(spark, target)
    written = store.write(tables, layouts=stored_layouts())
    rejected = [
        spark.read.parquet(store.snapshot_path(written, f"{SET_ASIDE}{name}")).select(
            F.lit(name).alias("table"), row_key(name).alias("row_key"), REASON
        )
        for name in WRITE_ORDER
    ]
    return reduce(DataFrame.unionByName, rejected)


def full_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], target: str, **ranking) -> DataFrame:
    """Replace the eight stored data tables with freshly loaded ones in one snapshot.

    Tables are loaded the standard way (dedup, parse, money; geolocation keeps
    its copies). Returns (table, rows now stored).
    """
    tables = stored_tables(raw, impute=False, **ranking)
    store = SnapshotStore(spark, target)
    ordered = {name: tables[name] for name in WRITE_ORDER if name != "product_category_name_translation"}
    snapshot_id = store.write(ordered, layouts=stored_layouts())
    return store.snapshot_rows(snapshot_id)


def replace_lookup(spark: SparkSession, translation: DataFrame, target: str) -> DataFrame:
    """Replace the stored category lookup, schema included; returns the rows written."""
    store = SnapshotStore(spark, target)
    snapshot_id = store.write({"product_category_name_translation": translation})
    return store.snapshot_rows(snapshot_id).select("rows")


def conform_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and column of its conformed schema: Spark type and 1-based position.

    Every row of every table is conformed (each value cast once, strict money
    casts included), so a table that cannot take its declared types fails
    here rather than at load time.
    """
    frames = []
    for name in RAW_TABLES:
        conformed = conform_types(name, raw[name])
        fields = conformed.schema.fields
        checked = conformed.agg(*[F.count(f.name).alias(f"_c{i}") for i, f in enumerate(fields)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table"),
                    F.lit(f.name).alias("column"),
                    F.lit(f.dataType.simpleString()).alias("spark_type"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"_c{i}").alias("_values"),
                )
                for i, f in enumerate(fields)
            ]
        )
        frames.append(checked.select(F.inline(rows)).drop("_values"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
