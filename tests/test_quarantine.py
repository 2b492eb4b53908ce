"""Rows that break constraints are set aside, each for its first reason; all others are stored."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopgauge.model import COLUMN_RULES, FOREIGN_KEYS, PRIMARY_KEYS
from shopgauge.operators import quarantine
from shopgauge.sources.loading import SET_ASIDE, quarantine_load, stored_tables, validation_report
from shopgauge.sources.snapshot import SnapshotStore
from shopgauge.sources.tables import read_raw_tables
from tests.fixtures import EDGE, counted, raw_tables


def plain_reasons(tables):
    """How often each table, key and reason occurs, by going through the rows one by one."""
    kept, reasons = defaultdict(list), Counter()
    for name in sorted(tables, key=lambda n: any(child == n for _, child, *_ in FOREIGN_KEYS)):
        key, taken = PRIMARY_KEYS.get(name, ()), set()
        parents = [(column, {r[pc] for r in kept[parent]}) for _, child, column, parent, pc in FOREIGN_KEYS if child == name]
        rows = tables[name]

        def orphan(row):
            return any(row[c] is not None and row[c] not in keys for c, keys in parents)

        # A row with all its parents is chosen before one without.
        for row in sorted(rows, key=orphan):
            rules = [(row[c], rule) for table, c, rule in COLUMN_RULES if table == name]
            values = tuple(row[k] for k in key)
            if any(v is None if rule == "not_null" else v is not None and len(v) > int(rule.split("_")[-1]) for v, rule in rules) or None in values:
                reason = "column"
            elif key and values in taken:
                reason = "repeated_key"
            else:
                taken.add(values)
                reason = "missing_parent" if orphan(row) else None
            if reason:
                reasons[name, "/".join(map(str, values)) if key else None, reason] += 1
            else:
                kept[name].append(row)
    return reasons, {name: len(kept[name]) for name in tables}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_quarantine_equals_a_plain_version(spark, data_dir, scratch, folder):
    raw = read_raw_tables(spark, f"{data_dir}/{folder}")
    expected, counts = plain_reasons({name: df.collect() for name, df in stored_tables(raw, impute=False).items()})
    got = Counter(tuple(r) for r in quarantine_load(spark, raw, scratch).collect())
    assert got == expected and got
    store = SnapshotStore(spark, scratch)
    stored = {name: store.table(name) for name in counts}
    assert {name: df.count() for name, df in stored.items()} == counts
    assert validation_report(stored).where("violations > 0").count() == 0


def test_every_reason_by_hand(spark, scratch):
    # Made-up rows: a person missing, a product stored twice, items of a product, an order and a seller that don't exist.
    tables = EDGE | {
        "customers": EDGE["customers"] + "\nc8,,recife,PE",
        "products": EDGE["products"] + "\np1,beleza_saude,200",
        "order_items": EDGE["order_items"] + "\no4,1,p9,s1,1.00,1.00\no9,1,p1,s1,1.00,1.00\no4,2,p1,s9,1.00,1.00",
        "order_payments": EDGE["order_payments"] + "\n,1,voucher,1,5.00\no9,1,voucher,1,6.00",
    }
    raw = raw_tables(spark, tables)
    for _ in range(2):  # the second load replaces the first
        got = sorted(tuple(r) for r in quarantine_load(spark, raw, scratch).where("table != 'payments'").collect())
        assert got == [
            ("customers", "c8", "column"),
            ("order_items", "o4/1", "missing_parent"),
            ("order_items", "o4/2", "missing_parent"),
            ("order_items", "o9/1", "missing_parent"),
            ("products", "p1", "repeated_key"),
        ]
    store = SnapshotStore(spark, scratch)
    lost = store.table(f"{SET_ASIDE}payments").select("order_id", F.col("payment_value").cast("string"), "reason").collect()
    assert [tuple(r) for r in lost] == [("o9", "6.00", "missing_parent")]
    assert store.table("payments").where("order_id is null").count() == 1


@pytest.mark.parametrize("copied", [quarantine.COPIED_ROWS, 0])
def test_flagged_rows_are_read_without_a_shuffle(spark, monkeypatch, capsys, copied):
    # Made-up rows: items of a product and an order that don't exist, and a product stored twice.
    tables = EDGE | {
        "products": EDGE["products"] + "\np1,beleza_saude,200",
        "order_items": EDGE["order_items"] + "\no4,1,p9,s1,1.00,1.00\no9,1,p1,s1,1.00,1.00\no1,1,p1,s1,7.00,1.00",
    }
    stored = stored_tables(raw_tables(spark, tables), impute=False)
    monkeypatch.setattr(quarantine, "COPIED_ROWS", copied)
    flagged = quarantine.flag_rows(stored)
    flagged["order_items"].explain()  # many numbers are matched by a shuffle, once, and the rows stored
    assert "hashpartitioning" not in capsys.readouterr().out
    found = flagged["order_items"].where("reason is not null").groupBy("reason").count().collect()
    assert {tuple(r) for r in found} == {("missing_parent", 2), ("repeated_key", 1)}
    assert flagged["products"].where("reason = 'repeated_key'").count() == 1


def test_rows_set_aside_are_found_once(spark):
    # Made-up rows: an order twice, an item without an order id, and one of an order that doesn't exist.
    tables = EDGE | {
        "shop_orders": EDGE["shop_orders"] + "\no8,c3,canceled,2018-05-02 00:00:00,,",
        "order_items": EDGE["order_items"] + "\n,1,p1,s1,1.00,1.00\no9,1,p1,s1,1.00,1.00",
    }
    stored = stored_tables(raw_tables(spark, tables), impute=False)
    orders, read = counted(spark, stored["orders"])
    flagged = quarantine.flag_rows(stored | {"orders": orders})
    assert quarantine.kept_rows(flagged["orders"]).count() == 9 == read.value
    aside = flagged["order_items"].where("reason is not null")
    assert sorted((r["order_id"] or "", r["reason"]) for r in aside.collect()) == [("", "column"), ("o9", "missing_parent")]
    assert not [f for f in aside.inputFiles() if "numbered-rows" in f]  # the whole table isn't searched again
