"""Exact global ranking without funnelling all rows through one task.

Spark's ``Window.orderBy`` with no partition moves every row to one task. The
operators here compute the same positions in ordered ranges of bounded size:

1. ``repartitionByRange`` splits the rows into ordered ranges (Spark samples
   the split points), and ``sortWithinPartitions`` orders each range. The
   order ends with a unique tie-breaker, so heavy ties in the leading value
   still spread over many ranges.
2. Each row records its range (``spark_partition_id``) and its index inside
   the range (from ``monotonically_increasing_id``), and the result is
   stored, which fixes ranges and indexes for every later use.
3. Per-range row counts (or weight sums) form a table with one row for each
   range; a running sum over it gives every range's offset.
4. A row's global position is its range offset plus its index in the range.

Few rows simply make one range. Ranking needs a checkpoint folder.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.session import stored

# Target rows per range.
ROWS_PER_BUCKET = 1_000_000

_BUCKET = "_rank_bucket"
_LOCAL = "_rank_local"


@dataclass(frozen=True)
class SortKey:
    """One ordering term: a column, its direction and where its nulls go."""

    column: str
    descending: bool = False
    nulls_first: bool = False


def _window_order(keys: Sequence[SortKey]) -> list[Column]:
    order = []
    for key in keys:
        c = F.col(key.column)
        if key.descending:
            order.append(c.desc_nulls_first() if key.nulls_first else c.desc_nulls_last())
        else:
            order.append(c.asc_nulls_first() if key.nulls_first else c.asc_nulls_last())
    return order


def ranged(df: DataFrame, order: Sequence[Column], ranges: int) -> DataFrame:
    """Rows in ``ranges`` ordered ranges with their range number and index inside it, stored."""
    index_in_range = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return stored(
        df.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumns({_BUCKET: F.spark_partition_id(), _LOCAL: index_in_range}),
        "ranges",
    )


def positions(
    df: DataFrame,
    keys: Sequence[SortKey],
    out: str = "position",
    partition_by: Sequence[str] = (),
    weight: str | None = None,
    total_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the given order.

    With ``weight`` the position is the sum of the weights of all earlier rows
    (so a row covers positions [out, out + weight)). With ``partition_by`` the
    order restarts in every group. The order must be total (end the keys with
    a unique column) for positions to be deterministic.
    """
    part = list(partition_by)
    n = df.count() if total_rows is None else total_rows
    ranges = max(1, math.ceil(n / rows_per_bucket))
    rows = ranged(df, [*[F.col(p).asc_nulls_first() for p in part], *_window_order(keys)], ranges)
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    per_range = rows.groupBy(*part, _BUCKET).agg(size.cast("long").alias("_rank_size"))
    running = Window.partitionBy(*part).orderBy(_BUCKET) if part else Window.orderBy(_BUCKET)
    offsets = per_range.select(
        *part,
        _BUCKET,
        F.coalesce(
            F.sum("_rank_size").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_rank_offset"),
    )
    if not part and weight is None:
        # Unpartitioned counts: the index inside the range is the position inside it.
        within = F.col(_LOCAL)
        return (
            rows.join(F.broadcast(offsets), _BUCKET, "inner")  # one row for each range
            .select(*df.columns, (F.col("_rank_offset") + within).cast("long").alias(out))
        )
    inner = Window.partitionBy(*part, _BUCKET).orderBy(_LOCAL)
    if weight is None:
        within = F.row_number().over(inner) - 1
    else:
        within = F.coalesce(F.sum(weight).over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        rows.withColumn("_rank_within", within)
        .join(offsets, [*part, _BUCKET], "inner")
        .select(*df.columns, (F.col("_rank_offset") + F.col("_rank_within")).cast("long").alias(out))
    )


def _null_place(key: SortKey) -> Column:
    """Sorts before a key's values: 0 for nulls that come first, 2 for those that come last."""
    return F.when(F.col(key.column).isNotNull(), 1).otherwise(0 if key.nulls_first else 2)


def ntiles(
    df: DataFrame, orders: Mapping[str, SortKey], unique: str, tiles: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """For each name in ``orders``, add SQL ``NTILE(tiles) OVER (ORDER BY its key, unique)``.

    Only the keys are sorted, all orders in one go. That finds the first row of
    each tile; every row's tile then follows from comparing it with those few.
    ``unique`` is a column without nulls or repeated values. ``df`` is read
    several times and must not change in between.
    """
    n, keys = df.count(), list(orders.values())
    values = [
        [F.col(k.column) if k is key else F.lit(None).cast(df.schema[k.column].dataType) for k in keys] for key in keys
    ]
    entries = [
        F.struct(
            F.lit(i).alias("order"),
            _null_place(key).alias("place"),
            *[v.alias(f"v{j}") for j, v in enumerate(values[i])],
            F.col(unique).alias("id"),
        )
        for i, key in enumerate(keys)
    ]
    order = [SortKey("order"), SortKey("place"), *[SortKey(f"v{j}", k.descending) for j, k in enumerate(keys)], SortKey("id")]
    ranked = positions(
        df.select(F.inline(F.array(*entries))), order, total_rows=n * len(keys), rows_per_bucket=rows_per_bucket
    )
    # The first n mod tiles tiles hold one row more than the others.
    firsts = [tile * (n // tiles) + min(tile, n % tiles) for tile in range(1, tiles)]
    wanted = [i * n + first for i in range(len(keys)) for first in firsts if first < n]
    # At most tiles - 1 rows for each order.
    cuts = ranked.where(F.col("position").isin(wanted)).collect()

    def reached(i: int, cut) -> Column:
        value, limit, place = F.col(keys[i].column), F.lit(cut[f"v{i}"]), _null_place(keys[i])
        later = value < limit if keys[i].descending else value > limit
        tied = value.eqNullSafe(limit) & (F.col(unique) >= F.lit(cut["id"]))
        return (place > cut["place"]) | ((place == cut["place"]) & (F.coalesce(later, F.lit(False)) | tied))

    return df.withColumns(
        {
            name: sum((reached(i, cut).cast("int") for cut in cuts if cut["order"] == i), F.lit(1))
            for i, name in enumerate(orders)
        }
    )


def sequential_ids(
    df: DataFrame,
    keys: Sequence[SortKey],
    out: str,
    total_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Gapless ids 1..n in the given order."""
    ranked = positions(df, keys, "_seq_pos", total_rows=total_rows, rows_per_bucket=rows_per_bucket)
    return ranked.withColumn(out, (F.col("_seq_pos") + 1).cast("long")).drop("_seq_pos")
