"""Row-level routing by the declared constraints: which rows may be stored, and why the others may not.

Every row of a table gets the first reason that holds, or none:

* ``column``: a value breaks a not-null or length rule, or a part of the primary key is null.
* ``repeated_key``: another row with the same primary key was chosen to stay.
* ``missing_parent``: a reference is set, but no row that stays has that key.

Rows get a number once and are stored with it. Broken keys are found from short digests; one pass over the rows
then finds those to set aside. Usually they are few: their numbers are copied to every task, so that the others never move.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.model import COLUMN_RULES, FOREIGN_KEYS, PRIMARY_KEYS
from shopgauge.operators.quality import breaks_rule, key_digest
from shopgauge.operators.skew import salted_join
from shopgauge.session import stored

REASON = "reason"

#: Up to this many keys or row numbers are copied to every task; more are matched by a shuffle.
COPIED_ROWS = 1_000_000

_ROW, _FOUND = "_row", "_found"


def _unfit(table: str, key: Sequence[str]) -> Column:
    """Whether a row breaks a column rule or has no complete key."""
    rules = [breaks_rule(column, rule) for of, column, rule in COLUMN_RULES if of == table]
    return reduce(Column.__or__, [*rules, *(F.col(k).isNull() for k in key)], F.lit(False))


def _is_few(rows: DataFrame) -> bool:
    """Whether stored rows of keys or numbers are few enough to be copied to every task."""
    return rows.limit(COPIED_ROWS + 1).count() <= COPIED_ROWS


def _lost_keys(links: Sequence[tuple[DataFrame, str]], parents: DataFrame, parent_column: str) -> DataFrame:
    """The references set in any of the tables that match no parent, each once, so that the search for parents is even."""
    children = [rows.where(F.col(column).isNotNull()).select(*key_digest(rows, [column])) for rows, column in links]
    keys, parents = reduce(DataFrame.union, children).distinct(), parents.where(F.col(parent_column).isNotNull())
    return stored(keys.join(parents.select(*key_digest(parents, [parent_column])), keys.columns, "left_anti"), "lost-keys")


def _shared_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys that several rows have, each once."""
    keys = rows.select(*key_digest(rows, key))
    return stored(keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows"), "shared-keys")


def _marked(rows: DataFrame, key: Sequence[str], found: DataFrame, mark: str) -> DataFrame:
    """The rows with their key's digest and a column ``mark``, true if the key is among the stored keys ``found``."""
    rows = rows.select("*", *key_digest(rows, key))
    if found.isEmpty():
        return rows.withColumn(mark, F.lit(False))
    names, found = found.columns, found.withColumn(mark, F.lit(True))
    joined = rows.join(F.broadcast(found), names, "left") if _is_few(found) else salted_join(rows, found, names, "left")
    return joined.withColumn(mark, F.coalesce(mark, F.lit(False)))


def _flagged(rows: DataFrame, key: Sequence[str], lost: Mapping[str, DataFrame]) -> DataFrame:
    """Numbered rows with their reason. ``lost`` has the lost keys of each column that refers to a parent."""
    columns = [c for c in rows.columns if c not in (REASON, _ROW)]
    if not key and not lost:
        return rows.select(*columns, REASON)
    # One pass over the rows finds all that may have to go, whatever is wrong with them.
    marked, orphan = rows.withColumn("_hash", F.xxhash64(*columns, _ROW)), F.lit(False)
    for i, (column, found) in enumerate(lost.items()):
        marked = _marked(marked, [column], found, f"_lost{i}").drop(*found.columns)
        orphan = orphan | (F.col(f"_lost{i}") & F.col(column).isNotNull())
    marked, shared = marked.withColumn("_orphan", orphan), F.lit(False)
    if key:
        keys = _shared_keys(rows.where(F.col(REASON).isNull()), key)
        marked, shared = _marked(marked, key, keys, "_shared"), F.col("_shared") & F.col(REASON).isNull()
    suspects = stored(marked.where(F.col(REASON).isNotNull() | F.col("_orphan") | shared), "suspects")
    reason = F.coalesce(REASON, F.when(F.col("_orphan"), "missing_parent"))
    if key:
        rivals = suspects.where(shared)
        chosen = rivals.groupBy(*keys.columns).agg(F.min(F.struct("_orphan", "_hash", _ROW))[_ROW].alias(_ROW))
        repeated = rivals.select(_ROW).join(chosen, _ROW, "left_anti").withColumn("_repeated", F.lit("repeated_key"))
        suspects, reason = suspects.join(repeated, _ROW, "left"), F.coalesce(REASON, "_repeated", F.when(F.col("_orphan"), "missing_parent"))
    aside = stored(suspects.withColumn(REASON, reason).where(F.col(REASON).isNotNull()).select(*columns, REASON, _ROW), "set-aside")
    few, numbers = _is_few(aside), aside.select(_ROW)
    kept = rows.join(F.broadcast(numbers) if few else numbers, _ROW, "left_anti").select(*columns)
    kept = kept if few else stored(kept, "kept-rows")
    return kept.withColumn(REASON, F.lit(None).cast("string")).union(aside.drop(_ROW))


def flag_rows(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS) -> dict[str, DataFrame]:
    """Each table with a column ``reason``, null for the rows that may be stored.

    ``tables`` are cleaned tables by stored name. Of the rows that share a key, one with parents is
    chosen if there is any. Needs a checkpoint folder.
    """
    references = [r[1:] for r in FOREIGN_KEYS if r[1] in tables]
    linked = {name for child, _, parent, _ in references for name in (child, parent)}
    rows = {name: df.withColumn(REASON, F.when(_unfit(name, keys.get(name, ())), "column")) for name, df in tables.items()}
    for name in rows:
        if name in linked or keys.get(name):  # read several times below
            rows[name] = stored(rows[name].withColumn(_ROW, F.monotonically_increasing_id()), "numbered-rows")
    children = {child for child, *_ in references}
    flagged = {name: _flagged(rows[name], keys.get(name, ()), {}) for name in tables if name not in children}
    lost = {
        parent: _lost_keys([(rows[child], column) for child, column, *to in references if tuple(to) == parent], kept_rows(flagged[parent[0]]), parent[1])
        for parent in dict.fromkeys(r[2:] for r in references)
    }
    for name in children:
        found = {column: lost[tuple(to)] for child, column, *to in references if child == name}
        flagged[name] = _flagged(rows[name], keys.get(name, ()), found)
    return flagged


def kept_rows(flagged: DataFrame) -> DataFrame:
    """The rows that may be stored, as they were."""
    return flagged.where(F.col(REASON).isNull()).drop(REASON)


def row_key(table: str) -> Column:
    """A row's primary key as text, its parts joined by a slash. Tables without a key give null."""
    parts = [F.col(k).cast("string") for k in PRIMARY_KEYS.get(table, ())]
    return F.concat_ws("/", *parts) if parts else F.lit(None).cast("string")
