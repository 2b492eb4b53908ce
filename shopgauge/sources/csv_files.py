"""CSV exports in and report CSVs out.

The marketplace delivers one headered, comma-separated UTF-8 file per table
with double-quote quoting, doubled embedded quotes and line breaks inside
quoted fields. Every column is read as text under its header name with a
declared string schema; '' and 'NA' read as null, and all other text is kept
byte for byte. Only the review file holds free text with line breaks, so only
it is read in multi-line mode (multi-line files cannot be split across tasks).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgauge.model import RAW_COLUMNS, RAW_TABLES

# Text tokens that read as a missing value.
NULL_TOKENS = ("", "NA")
# Tables whose free text may contain quoted line breaks.
MULTILINE_TABLES = ("order_reviews",)
BOM = "﻿"


def export_file_name(table: str) -> str:
    return f"{table}.csv"


def string_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def _null_tokens(column: str):
    c = F.col(column)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one export with its declared string schema, mapping columns by header name."""
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", table in MULTILINE_TABLES)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
    )
    schema = string_schema(table)
    header = spark.read.option("header", False).option("multiLine", False).csv(path).limit(1)
    names = [str(v).lstrip(BOM) for v in header.first()]
    # The declared columns are all strings; read by position, then name by header.
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(names))])
    df = reader.option("enforceSchema", True).schema(positional).csv(path)
    df = df.toDF(*names)
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path}: missing declared columns {missing}")
    return df.select(*[_null_tokens(f.name).alias(f.name) for f in schema.fields])


def read_csv_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the nine exports under ``folder`` as string tables keyed by raw name."""
    base = folder.rstrip("/")
    return {t: read_csv_export(spark, f"{base}/{export_file_name(t)}", t) for t in RAW_TABLES}


def ingest_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: rows read, copies included."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a report as a headered UTF-8 CSV folder with no index column. Text keeps its outer spaces."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report CSV folder back, all columns as text."""
    return spark.read.option("header", True).option("escape", '"').csv(path)
