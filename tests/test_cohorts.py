"""Cohort retention checked against a plain Python computation."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from shopgauge.plans.customers import cohort_retention
from shopgauge.sources.tables import load_tables


def test_cohort_retention_matches_python(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    person = {r["customer_id"]: r["customer_unique_id"] for r in t.customers.collect() if r["customer_unique_id"]}
    months = defaultdict(set)
    for o in t.orders.collect():
        ts = o["order_purchase_timestamp"]
        if o["order_status"] == "delivered" and ts is not None and o["customer_id"] in person:
            months[person[o["customer_id"]]].add((ts.year, ts.month))
    counts, sizes = defaultdict(int), defaultdict(int)
    for ms in months.values():
        first = min(ms)
        sizes[first] += 1
        for y, m in ms:
            counts[(first, (y - first[0]) * 12 + m - first[1])] += 1
    got = {((r["cohort_month"].year, r["cohort_month"].month), r["month_offset"]): r for r in cohort_retention(t).collect()}
    assert set(got) == set(counts)
    for key, active in counts.items():
        row = got[key]
        assert row["active_customers"] == active and row["cohort_size"] == sizes[key[0]]
        want = (Decimal(100 * active) / Decimal(sizes[key[0]])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row["retention_rate"] == want
