"""Reports that relate orders, people and words, against plain Python over the same loaded rows."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopgauge.model import SEGMENT_ORDER
from shopgauge.operators.cleaning import drop_duplicate_rows
from shopgauge.plans import reports as R
from shopgauge.plans.baskets import category_affinity
from shopgauge.plans.customers import segment_migration
from shopgauge.plans.late_risk import late_delivery_risk
from shopgauge.plans.reconciliation import payment_reconciliation
from shopgauge.plans.reviews import review_terms
from shopgauge.sources.tables import load_tables, read_raw_table, tables_from_raw
from tests.fixtures import EDGE, raw_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, f"{data_dir}/odd")


def test_reconciliation_equals_a_plain_version(t):
    status = {r["order_id"]: r["order_status"] for r in t.orders.collect()}
    charged, paid = defaultdict(Decimal), defaultdict(Decimal)
    for r in t.order_items.collect():
        charged[r["order_id"]] += r["price"] + (r["freight_value"] or 0)
    for r in t.payments.collect():
        paid[r["order_id"]] += r["payment_value"]
    expected = set()
    for order in {*status, *charged, *paid}:
        a, b = charged.get(order, Decimal(0)), paid.get(order, Decimal(0))
        issue = (
            "unknown order" if order not in status
            else "no items" if order not in charged
            else "no payments" if order not in paid
            else "overpaid" if b > a else "underpaid"
        )
        if order not in status or a != b:
            expected.add((order, status.get(order), a, b, b - a, issue))
    got = {tuple(r) for r in payment_reconciliation(t).collect()}
    assert got == expected and None in {r[0] for r in got}
    assert sum(r[4] for r in got) == sum(paid.values()) - sum(charged.values())


def test_reconciliation_names_each_issue(spark):
    # Made-up orders: o5 to o8 have no items; o4 has neither after this change.
    tables = EDGE | {"order_payments": "order_id,payment_sequential,payment_value\no1,1,100.00\no2,1,200.01\no5,1,9.00\no9,1,1.00\n,1,2.00"}
    got = {r["order_id"]: (r["issue"], str(r["difference"])) for r in payment_reconciliation(tables_from_raw(raw_tables(spark, tables))).collect()}
    assert got == {"o2": ("overpaid", "0.01"), "o3": ("no payments", "-50.00"), "o5": ("no items", "9.00"), "o9": ("unknown order", "1.00"), None: ("unknown order", "2.00")}


def test_affinity_equals_a_plain_version(t):
    baskets = defaultdict(set)
    for r in R.item_categories(t).collect():
        baskets[r["order_id"]].add(r["category"])
    alone = Counter(c for b in baskets.values() for c in b)
    together = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    got = {(r["category_a"], r["category_b"]): r for r in category_affinity(t).collect()}
    assert {k: r["orders_together"] for k, r in got.items()} == together and together
    for (a, b), r in got.items():
        assert (r["orders_a"], r["orders_b"]) == (alone[a], alone[b])
        assert r["lift"] == pytest.approx(together[a, b] * len(baskets) / (alone[a] * alone[b]))
    orders = {r["category"]: r["orders"] for r in R.category_performance(t).collect()}
    assert alone == orders


def plain_segments(t, day):
    """customer_unique_id: (segment, monetary), from the orders bought up to a day."""
    person = {r["customer_id"]: r["customer_unique_id"] for r in t.customers.collect()}
    paid = defaultdict(Decimal)
    for r in t.payments.collect():
        paid[r["order_id"]] += r["payment_value"]
    people = defaultdict(list)
    for r in t.orders.collect():
        bought, who = r["order_purchase_timestamp"], person.get(r["customer_id"])
        if r["order_status"] == "delivered" and bought and bought.date() <= day and r["order_id"] in paid and who:
            people[who].append((bought, paid[r["order_id"]]))
    rows = {who: (max(b for b, _ in orders).date(), len(orders), sum(p for _, p in orders)) for who, orders in people.items()}

    def fifths(key):
        order, n = sorted(rows, key=key), len(rows)
        sizes = [n // 5 + (i < n % 5) for i in range(5)]
        score = [i + 1 for i, size in enumerate(sizes) for _ in range(size)]
        return dict(zip(order, score))

    recency = fifths(lambda w: (-rows[w][0].toordinal(), w))
    frequency, monetary = fifths(lambda w: (rows[w][1], w)), fifths(lambda w: (rows[w][2], w))
    out = {}
    for who in rows:
        r, f, m = recency[who], frequency[who], monetary[who]
        rules = [min(r, f, m) >= 4, min(r, f, m) >= 3, r >= 4 and f <= 2, r <= 2 and min(f, m) >= 3, max(r, f, m) <= 2, True]
        out[who] = SEGMENT_ORDER[rules.index(True)], rows[who][2]
    return out


def test_migration_equals_a_plain_version(t):
    before, after = (plain_segments(t, dt.date.fromisoformat(d)) for d in ("2022-12-31", "2023-08-31"))
    people, added = Counter(), defaultdict(Decimal)
    for who, (segment, spent) in after.items():
        was, earlier = before.get(who, ("New", Decimal(0)))
        people[was, segment] += 1
        added[was, segment] += spent - earlier
    got = {(r["from_segment"], r["to_segment"]): r for r in segment_migration(t, "2022-12-31", "2023-08-31").collect()}
    assert {k: r["people"] for k, r in got.items()} == people
    assert {k: r["added_revenue"] for k, r in got.items()} == added


def plain_words(text):
    words, word = set(), ""
    for c in (text or "") + " ":
        kind = unicodedata.category(c)[0]
        if kind == "L" or kind == "M" and word:
            word += c
        else:
            words |= {word.lower()} - {""}
            word = ""
    return words


def test_terms_equal_a_plain_version(spark, data_dir):
    reviews = drop_duplicate_rows(read_raw_table(spark, f"{data_dir}/odd", "order_reviews"))
    scores = defaultdict(list)
    for r in reviews.collect():
        for word in plain_words(r["review_comment_title"]) | plain_words(r["review_comment_message"]):
            scores[word].append(r["review_score"])
    got = {r["word"]: (r["reviews"], r["average_score"]) for r in review_terms(reviews).collect()}

    def mean(values):
        known = [v for v in values if v is not None]
        return (Decimal(sum(known)) / len(known)).quantize(Decimal("0.01"), ROUND_HALF_UP) if known else None

    assert got == {word: (len(s), mean(s)) for word, s in scores.items()} and len(got) > 50


def test_terms_split_like_readers_do(spark):
    # Made-up reviews. An accent may be part of its letter or a mark after it; the two are not the same word.
    marked = "e\u0301"
    rows = [("\u00d3timo!!", "\u00f3timo \u00f3timo 5estrelas\r\n\u00d3TIMO", 5), (None, f"\u0301{marked}-{marked} \U0001f600bom", None), (None, None, 1), ("", "\u00e9", 2)]
    table = spark.createDataFrame(rows, "review_comment_title string, review_comment_message string, review_score int")
    got = {r["word"]: (r["reviews"], r["average_score"]) for r in review_terms(table).collect()}
    five = Decimal("5.00")
    assert got == {"\u00f3timo": (1, five), "estrelas": (1, five), marked: (1, None), "bom": (1, None), "\u00e9": (1, Decimal("2.00"))}


def test_risk_ranks_and_is_calibrated(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    scored = late_delivery_risk(t)
    start = F.lit("2023-01-01").cast("timestamp_ntz")
    assert scored.count() == t.orders.where(F.col("order_purchase_timestamp") >= start).count()
    known = t.orders.where("order_status = 'delivered' and order_delivered_customer_date is not null and order_estimated_delivery_date is not null")
    rows = known.join(scored, "order_id").select("late_risk", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late")).toPandas()
    late, n = rows["late"].sum(), len(rows)
    assert late >= 100
    ranks = rows["late_risk"].rank()
    assert (ranks[rows["late"]].sum() - late * (late + 1) / 2) / (late * (n - late)) >= 0.8
    assert abs(rows["late_risk"].mean() - late / n) < 0.03


def test_risk_cannot_see_the_outcome(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    new = F.col("order_purchase_timestamp") >= F.lit("2023-01-01").cast("timestamp_ntz")
    later = F.col("order_estimated_delivery_date") + F.expr("interval 90 days")
    changes = {"order_status": F.lit("canceled"), "order_delivered_carrier_date": later, "order_delivered_customer_date": later}
    changed = t.with_tables(orders=t.orders.withColumns({c: F.when(new, v).otherwise(F.col(c)) for c, v in changes.items()}))
    one, other = ({r["order_id"]: r["late_risk"] for r in late_delivery_risk(x).collect()} for x in (t, changed))
    assert one.keys() == other.keys() and all(one[k] == pytest.approx(other[k], abs=1e-9) and 0 <= one[k] <= 1 for k in one)


def test_risk_without_a_past(spark):
    t = tables_from_raw(raw_tables(spark))
    assert {r["late_risk"] for r in late_delivery_risk(t, "2018-01-01").collect()} == {0.5}
    assert late_delivery_risk(t, "2019-01-01").count() == 0
