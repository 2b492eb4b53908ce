"""Read the raw marketplace exports and load them as the cleaned dataset.

"Loaded" means what every report assumes: exact duplicate rows dropped (rows
that share a key but differ stay), text timestamps parsed with invalid or blank
text giving null, money text as exact decimal(18,2), null category and review
texts replaced by their defaults, and the product measure names corrected.
Product measures are not imputed here; the snapshot job does that.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgauge.model import (
    CLUSTER_KEYS,
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    MONEY_COLUMNS,
    PRODUCT_RENAMES,
    RAW_COLUMNS,
    RAW_TABLES,
    TEXT_DEFAULTS,
    TIMESTAMP_COLUMNS,
    Tables,
)
from shopgauge.operators.cleaning import (
    cast_money,
    coerce_timestamps,
    drop_duplicate_rows,
    drop_rare_duplicates,
    fill_constants,
    rename_columns,
)
from shopgauge.session import stored


def raw_table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_schema(name: str) -> T.StructType:
    """Declared schema of a raw Parquet export: text, except int and double columns."""
    fields = []
    for c in RAW_COLUMNS[name]:
        if c in INT_COLUMNS.get(name, ()):
            dtype = T.IntegerType()
        elif c in DOUBLE_COLUMNS.get(name, ()):
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(c, dtype, True))
    return T.StructType(fields)


def read_raw_table(spark: SparkSession, root: str, name: str, file: str | None = None) -> DataFrame:
    """Read one raw export table stored as Parquet under ``root``, with its columns' stored types.

    The table is stored under its own name unless ``file`` names another.

    Columns are matched by name. Product measures may have the export's misspelt names or
    the corrected ones; a declared column that is missing fails the read.
    """
    stored = spark.read.parquet(raw_table_path(root, file or name))
    columns = []
    for c in RAW_COLUMNS[name]:
        corrected = PRODUCT_RENAMES.get(c, c) if name == "products" else c
        found = next((x for x in (c, corrected) if x in stored.columns), None)
        if found is None:
            raise ValueError(f"{name} has no column {c}")
        columns.append(F.col(found).alias(c))
    return stored.select(columns)


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the nine raw export tables, keyed by raw table name."""
    return {name: read_raw_table(spark, root, name) for name in RAW_TABLES}


def conform_types(name: str, df: DataFrame) -> DataFrame:
    """Give a raw table its declared names and Spark types, matching columns by name.

    Timestamps parse to timestamp_ntz, money to decimal(18,2), integer and
    double columns are cast to int and double; other columns stay strings.
    """
    df = cast_money(coerce_timestamps(df, TIMESTAMP_COLUMNS.get(name, ())), MONEY_COLUMNS.get(name, ()))
    schema = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    casts = {}
    for c in INT_COLUMNS.get(name, ()):
        if schema.get(c, "int") != "int":
            casts[c] = F.col(c).cast("int")
    for c in DOUBLE_COLUMNS.get(name, ()):
        if schema.get(c, "double") != "double":
            casts[c] = F.col(c).cast("double")
    if casts:
        df = df.withColumns(casts)
    if name == "products":
        df = rename_columns(df, PRODUCT_RENAMES)
    return df


def clean_table(name: str, df: DataFrame, dedup: bool = True, fill: bool = True, store: bool = False) -> DataFrame:
    """Dedup, type and fill one raw table the way the load job does.

    ``store`` says that the result will be stored, not joined at once, so rows without a copy need not move.
    """
    if dedup:
        df = drop_rare_duplicates(df) if store else drop_duplicate_rows(df, CLUSTER_KEYS.get(name))
    df = conform_types(name, df)
    if fill:
        df = fill_constants(df, TEXT_DEFAULTS.get(name, {}))
    return df


#: Raw tables that loading cleans -> field of the loaded dataset.
CLEANED_FIELDS = {
    "customers": "customers",
    "shop_orders": "orders",
    "order_items": "order_items",
    "order_payments": "payments",
    "order_reviews": "reviews",
    "products": "products",
}


def _loaders(raw_of, dedup: bool = True) -> dict:
    """Zero-argument builders of the loaded tables from a raw-table accessor."""

    def cleaned(name: str):
        return lambda: clean_table(name, raw_of(name), dedup)

    return {
        **{field: cleaned(name) for name, field in CLEANED_FIELDS.items()},
        "sellers": lambda: conform_types("sellers", raw_of("sellers")),
        "geolocation": lambda: conform_types("geolocation", raw_of("geolocation")),
        "translation": lambda: raw_of("category_translation").select(*RAW_COLUMNS["category_translation"]),
    }


def tables_from_raw(raw: Mapping[str, DataFrame]) -> Tables:
    """Build the loaded dataset from raw tables keyed by raw name."""
    return Tables(**_loaders(lambda name: raw[name]))


def stored_once(spark: SparkSession, root: str) -> Tables:
    """The dataset of ``load_tables``, each table cleaned and stored on first use.

    For jobs that read the same tables many times: copies are looked for only once. Needs a checkpoint folder.
    """

    def cleaned(name: str):
        return lambda: stored(clean_table(name, read_raw_table(spark, root, name), store=True), f"clean-{name}")

    return load_tables(spark, root).with_tables(**{field: cleaned(name) for name, field in CLEANED_FIELDS.items()})


def load_tables(spark: SparkSession, root: str, dedup: bool = True) -> Tables:
    """The loaded dataset over the raw exports under ``root``; tables are read on first use.

    Without ``dedup``, exact copies of rows stay. That saves a shuffle where copies can't change the answer.
    """
    return Tables(**_loaders(lambda name: read_raw_table(spark, root, name), dedup))
