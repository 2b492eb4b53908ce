"""What a later export changes in the data of an earlier one: new records and changed values.

Both exports of a table are grouped by key in one shuffle. The smallest and the largest row of a side are equal
exactly if all its rows are copies, so neither export has to be deduplicated first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What identifies a record of each raw table.
RECORD_KEYS = {
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}


def plain_text(value: Column, kind: str) -> Column:
    """A value as text; numbers without an exponent or needless zeros: 250, 0.5."""
    text = value.cast("string")
    if kind not in ("double", "float"):
        return text
    whole = (value == F.floor(value)) & (F.abs(value) < 1e18)
    return F.when(whole, value.try_cast("bigint").cast("string")).otherwise(
        F.coalesce(F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", ""), text)
    )


def table_changes(earlier: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """row_key, change, column_name, old_value and new_value of the records that ``later`` adds or changes.

    A record that has several different rows in either export is 'ambiguous'. Rows with a null in their key
    can't be matched: each different one that ``earlier`` lacks is 'new'. Records that only ``earlier``
    has are taken as unchanged.
    """
    kinds = dict(earlier.dtypes)
    whole = F.struct(*earlier.columns)
    unmatched = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    rows = earlier.select(*keys, whole.alias("old"), F.lit(None).cast(earlier.select(whole.alias("row")).schema["row"].dataType).alias("new"))
    rows = rows.union(later.select(*keys, F.lit(None), F.struct(*[F.col(c).cast(kinds[c]).alias(c) for c in earlier.columns])))
    records = rows.groupBy(*keys, F.when(unmatched, F.coalesce("old", "new")).alias("loose")).agg(
        *[f(side).alias(f"{f.__name__}_{side}") for side in ("old", "new") for f in (F.min, F.max)]
    )
    old, new = F.col("min_old"), F.col("min_new")
    ambiguous = (old != F.col("max_old")) | (new != F.col("max_new"))

    def entry(change: str, column: str | None = None) -> Column:
        values = [plain_text(side[column], kinds[column]) if column else F.lit(None).cast("string") for side in (old, new)]
        return F.struct(F.lit(change).alias("change"), F.lit(column).cast("string").alias("column_name"), values[0].alias("old_value"), values[1].alias("new_value"))

    changed = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), entry("changed", c)) for c in earlier.columns]))
    found = F.when(old.isNull(), F.array(entry("new"))).when(ambiguous, F.array(entry("ambiguous"))).otherwise(changed)
    key = F.when(~unmatched, F.concat_ws("/", *[plain_text(F.col(k), kinds[k]) for k in keys]))
    return records.where(new.isNotNull()).select(key.alias("row_key"), F.explode(found).alias("found")).select("row_key", "found.*")


def export_changes(earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame]) -> DataFrame:
    """The changes of every table in ``later``, under its name, against the table of that name in ``earlier``."""
    changes = [table_changes(earlier[name], rows, RECORD_KEYS[name]).select(F.lit(name).alias("table"), "*") for name, rows in later.items()]
    return reduce(DataFrame.unionByName, changes)
