"""Profiling, cleaning reports and the stored schema's constraints as validation jobs.

Each check is one aggregation pass per table and returns a small report
DataFrame; the snapshot job refuses to write when any check finds violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgauge.model import (
    COLUMN_RULES,
    FOREIGN_KEYS,
    MONEY_COLUMNS,
    PRIMARY_KEYS,
    PRODUCT_MEASURES,
    PRODUCT_RENAMES,
    TEXT_DEFAULTS,
    TIMESTAMP_COLUMNS,
)
from shopgauge.functions.numeric import to_money
from shopgauge.functions.temporal import parse_timestamp
from shopgauge.operators.ranking import SortKey, positions, sequential_ids
from shopgauge.session import stored


def _present(df: DataFrame, column: str) -> Column:
    """True when the value is not null and, for doubles, not NaN."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _column_counts(table: str, df: DataFrame) -> DataFrame:
    """One row per column: table, column, spark_type, position, row_count, non_null_count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_present(df, c)).alias(f"_c{i}") for i, c in enumerate(df.columns)
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table"),
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("spark_type"),
                F.lit(i + 1).alias("position"),
                F.col("_rows").alias("row_count"),
                F.col(f"_c{i}").alias("non_null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and column: stored type, row count and non-null count (NaN is null)."""
    frames = [_column_counts(name, df) for name, df in raw.items()]
    return _union(frames).select(
        "table",
        "column",
        "spark_type",
        F.col("row_count").cast("bigint"),
        F.col("non_null_count").cast("bigint"),
    )


def null_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows whose value is null (or NaN for doubles)."""
    frames = [_column_counts(name, df) for name, df in raw.items()]
    return _union(frames).select(
        "table", "column", (F.col("row_count") - F.col("non_null_count")).cast("bigint").alias("null_count")
    )


def dedup_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after whole-row dedup, from one grouping pass each."""
    frames = []
    for name, df in raw.items():
        frames.append(
            df.groupBy(*df.columns)
            .count()
            .agg(F.sum("count").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
            .select(
                F.lit(name).alias("table"),
                F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
                F.col("rows_after").cast("bigint"),
            )
        )
    return _union(frames)


def coerce_order_timestamps(shop_orders: DataFrame) -> DataFrame:
    """Every raw order row (copies included) with its five timestamps parsed."""
    cols = TIMESTAMP_COLUMNS["shop_orders"]
    return shop_orders.select("order_id", *[parse_timestamp(F.col(c)).alias(c) for c in cols])


def fill_report(deduped: Mapping[str, DataFrame]) -> DataFrame:
    """Per defaulted column: values filled and nulls remaining after the fill (0)."""
    frames = []
    for table, defaults in TEXT_DEFAULTS.items():
        df = deduped[table]
        for column, default in defaults.items():
            frames.append(
                df.agg(
                    F.count_if(F.col(column).isNull()).alias("filled"),
                    F.count_if(F.coalesce(F.col(column), F.lit(default)).isNull()).alias("remaining_nulls"),
                ).select(
                    F.lit(table).alias("table"),
                    F.lit(column).alias("column"),
                    F.col("filled").cast("bigint"),
                    F.col("remaining_nulls").cast("bigint"),
                )
            )
    return _union(frames)


def money_report(deduped: Mapping[str, DataFrame]) -> DataFrame:
    """Per money column: converted values and their exact sum; bad text fails the job."""
    frames = []
    for table, columns in MONEY_COLUMNS.items():
        df = deduped[table]
        for column in columns:
            value = to_money(F.col(column), column)
            frames.append(
                df.agg(
                    F.count(value).alias("non_null"),
                    F.sum(value).cast("decimal(38,2)").alias("total"),
                ).select(
                    F.lit(table).alias("table"),
                    F.lit(column).alias("column"),
                    F.col("non_null").cast("bigint"),
                    "total",
                )
            )
    return _union(frames)


def measures_long(products: DataFrame) -> DataFrame:
    """Product measures as (column, value) rows, non-null and non-NaN values only."""
    products = products.withColumnsRenamed({k: v for k, v in PRODUCT_RENAMES.items() if k in products.columns})
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in PRODUCT_MEASURES]
    )
    long = products.select(F.inline(pairs))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def measure_null_counts(products: DataFrame) -> DataFrame:
    """Per product measure: nulls (or NaN) to fill."""
    products = products.withColumnsRenamed({k: v for k, v in PRODUCT_RENAMES.items() if k in products.columns})
    aggs = [F.count_if(~_present(products, c)).alias(c) for c in PRODUCT_MEASURES]
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("filled")) for c in PRODUCT_MEASURES])
    return products.agg(*aggs).select(F.inline(rows))


def exact_medians(products: DataFrame, **ranking) -> DataFrame:
    """Exact median of every product measure: the middle value, or the mean of the two middle ones.

    Values are first reduced to (column, value, count); the middle ranks are
    then found with a distributed weighted ranking, so no task ever holds all
    values of a column. An all-null column has no row.
    """
    freq = stored(measures_long(products).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")), "measure-values")
    totals = freq.groupBy("column").agg(F.sum("n").alias("total"))
    ranked = positions(freq, [SortKey("value")], "start", partition_by=["column"], weight="n", **ranking)
    lo = F.floor((F.col("total") - 1) / 2)
    hi = F.floor(F.col("total") / 2)

    def covers(k: Column) -> Column:
        return (F.col("start") <= k) & (k < F.col("start") + F.col("n"))

    # At most seven totals rows, one per measure.
    picked = ranked.join(F.broadcast(totals), "column").where(covers(lo) | covers(hi))
    return picked.groupBy("column").agg(
        ((F.max_by("value", F.when(covers(lo), F.lit(1)).otherwise(0)) +
          F.max_by("value", F.when(covers(hi), F.lit(1)).otherwise(0))) / 2).alias("median")
    )


def median_report(products: DataFrame, approximate: bool = False, **ranking) -> DataFrame:
    """Per measure: the median used for imputation and how many nulls it fills."""
    if approximate:
        medians = measures_long(products).groupBy("column").agg(
            F.percentile_approx("value", 0.5, 10000).alias("median")
        )
    else:
        medians = exact_medians(products, **ranking)
    order = F.array_position(F.array(*[F.lit(c) for c in PRODUCT_MEASURES]), F.col("column"))
    return (
        measure_null_counts(products)
        .join(medians, "column", "left")
        .orderBy(order)
        .select("column", F.col("median").cast("double"), F.col("filled").cast("bigint"))
    )


def impute_medians(products: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Fill null (or NaN) product measures with the given per-column medians."""
    fills = {}
    for c in PRODUCT_MEASURES:
        m = medians.get(c)
        if m is not None and c in products.columns:
            fills[c] = F.when(_present(products, c), F.col(c)).otherwise(F.lit(float(m)))
    return products.withColumns(fills) if fills else products


def add_payment_ids(payments: DataFrame, **ranking) -> DataFrame:
    """Give every payment row a gapless payment_id 1..n in a reproducible order.

    Order: order_id (nulls last), payment_sequential, then the remaining columns.
    """
    keys = [
        SortKey("order_id"),
        SortKey("payment_sequential"),
        SortKey("payment_type"),
        SortKey("payment_installments"),
        SortKey("payment_value"),
    ]
    with_ids = sequential_ids(payments, keys, "payment_id", **ranking)
    return with_ids.select("payment_id", *[c for c in payments.columns])


def breaks_rule(column: str, rule: str) -> Column:
    """Whether a value breaks a declared column rule. Only not_null looks at nulls."""
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    return F.coalesce(F.char_length(c) > F.lit(int(rule.rsplit("_", 1)[1])), F.lit(False))


def check_columns(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column, rule): rows breaking not-null or maximum-length rules."""
    frames = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, rule in COLUMN_RULES:
        by_table.setdefault(table, []).append((column, rule))
    for table, rules in by_table.items():
        df = stored[table]
        aggs = []
        for i, (column, rule) in enumerate(rules):
            aggs.append(F.count_if(breaks_rule(column, rule)).alias(f"_v{i}"))
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table"),
                    F.lit(column).alias("column"),
                    F.lit(rule).alias("rule"),
                    F.col(f"_v{i}").cast("bigint").alias("violations"),
                )
                for i, (column, rule) in enumerate(rules)
            ]
        )
        frames.append(df.agg(*aggs).select(F.inline(rows)))
    return _union(frames)


def key_digest(df: DataFrame, key: Sequence[str]) -> list[Column]:
    """Columns that are equal for equal keys without nulls: text keys give 128 bits of hashes, which are much shorter.

    Even among 10^12 different keys, two share all bits with a chance of about one in 10^15.
    """
    if not any(isinstance(df.schema[k].dataType, T.StringType) for k in key):
        return [F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]
    return [F.xxhash64(*key).alias("_k0"), F.xxhash64(F.lit("second"), *key).alias("_k1")]


def check_primary_keys(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: distinct non-null keys held by two or more rows, and rows with a null key part."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        df = stored[table]
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | F.col(k).isNull()
        keys = df.select(*key_digest(df, key), any_null.alias("_null"))
        per_key = keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.count_if(~F.col("_null") & (F.col("n") > 1)).alias("duplicated_keys"),
                F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).alias("null_keys"),
            ).select(
                F.lit(table).alias("table"),
                F.lit(",".join(key)).alias("key_columns"),
                F.col("duplicated_keys").cast("bigint"),
                F.col("null_keys").cast("bigint"),
            )
        )
    return _union(frames)


def check_foreign_keys(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Per declared foreign key: child rows with a non-null key that matches no parent."""
    frames = []
    for name, child, ccol, parent, pcol in FOREIGN_KEYS:
        # Count child rows per key first, so a key held by a third of the rows
        # reaches the anti join as one row.
        links = stored[child].where(F.col(ccol).isNotNull())
        links = links.select(*key_digest(links, [ccol]))
        keys = links.groupBy(*links.columns).agg(F.count(F.lit(1)).alias("_n"))
        parents = stored[parent].where(F.col(pcol).isNotNull())
        parents = parents.select(*key_digest(parents, [pcol]))
        frames.append(
            keys.join(parents, links.columns, "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphans"))
            .select(F.lit(name).alias("constraint"), F.col("orphans").cast("bigint"))
        )
    return _union(frames)
