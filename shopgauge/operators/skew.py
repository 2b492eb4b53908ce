"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge or hash join sends every row of one key to one task, so a
product or seller with a third of all item rows would make one task do a
third of the join. ``salted_join`` splits such hot keys:

1. Count rows per key on the large side (a partial aggregation, so each task
   sends one row per key). Keys with more than ``rows_per_task`` rows are hot;
   there are at most N / rows_per_task of them, which bounds the broadcast.
2. A hot key gets ``ceil(count / rows_per_task)`` salts. Each large-side row
   of a hot key takes one salt from a hash of the row; other rows take salt 0.
3. The small side's rows of hot keys are repeated once per salt; other rows
   keep salt 0. Joining on (key, salt) then matches exactly the same pairs as
   the plain join, with each hot key spread over its salts.

Inner and left joins (large side on the left) are supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key a single task should handle at most.
ROWS_PER_TASK = 1_000_000

_SALT = "_salt"
_SALTS = "_salts"


def hot_keys(df: DataFrame, on: Sequence[str], rows_per_task: int | None = None) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, with the number of salts each needs."""
    rows_per_task = rows_per_task or ROWS_PER_TASK
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > rows_per_task).select(
        *on, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias(_SALTS)
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``large.join(small, on, how)`` with hot keys of ``large`` split over several tasks.

    ``hot`` may be given as ``hot_keys`` of a cheaper table whose rows per key
    bound those of ``large`` (for example the item table under a join that
    keeps one row per item), so the large side is not evaluated twice.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how!r}")
    on = list(on)
    # At most rows(large) / rows_per_task rows: the broadcast is bounded.
    hot = F.broadcast(hot if hot is not None else hot_keys(large, on, rows_per_task))
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salted_large = large.join(hot, on, "left").withColumn(
        _SALT, F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(_SALTS)).cast("int"))
    ).drop(_SALTS)
    salted_small = small.join(hot, on, "left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_SALTS).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(_SALTS) - 1))
        ),
    ).drop(_SALTS)
    return salted_large.join(salted_small, [*on, _SALT], how).drop(_SALT)
