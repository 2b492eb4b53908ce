"""Compare a Spark result with a DuckDB result: same columns, same rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from shopgauge.model import RAW_TABLES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.11e}")
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01"))) if v.as_tuple().exponent >= -2 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in rows)


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def difference(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    (sc, sr), (dc, dr) = spark_result, duck_result
    if sc != dc:
        return f"columns differ: spark {sc} vs sql {dc}"
    if sr == dr:
        return None
    only_s = list((sr - dr).elements())[:limit]
    only_d = list((dr - sr).elements())[:limit]
    return (
        f"rows differ: spark {sum(sr.values())} vs sql {sum(dr.values())}; "
        f"only in spark {only_s}; only in sql {only_d}"
    )
