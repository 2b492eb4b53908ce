"""Reports for planning and data changes, against plain Python over the same loaded rows."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from shopgauge.model import OrderFilter
from shopgauge.plans import reports as R
from shopgauge.plans.cities import city_sales
from shopgauge.plans.cube import dashboard_cube
from shopgauge.plans.customers import rfm_segment_table
from shopgauge.plans.filters import scoped_orders
from shopgauge.plans.forecast import demand_forecast
from shopgauge.plans.handover import seller_delays
from shopgauge.sources.changes import RECORD_KEYS, export_changes, table_changes
from shopgauge.sources.tables import load_tables, read_raw_table, tables_from_raw
from shopgauge.streaming.jobs import stream_order_status
from tests.fixtures import EDGE, raw_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, f"{data_dir}/odd")


def cents(value):
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_seller_delays_equal_a_plain_version(t):
    deadlines = {}
    for r in t.order_items.where("shipping_limit_date is not null").collect():
        pair = r["order_id"], r["seller_id"]
        deadlines[pair] = max(r["shipping_limit_date"], deadlines.get(pair, dt.datetime.min))
    orders = {r["order_id"]: r for r in scoped_orders(t).collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (order, seller), deadline in deadlines.items():
        r = orders.get(order)
        if r is None or r["order_delivered_carrier_date"] is None:
            continue
        over = max(r["order_delivered_carrier_date"] - deadline, dt.timedelta())
        arrived, promised = r["order_delivered_customer_date"], r["order_estimated_delivery_date"]
        late = bool(arrived and promised and arrived > promised)
        found = expected[seller]
        for i, value in enumerate((1, bool(over), int(over.total_seconds()), late, late and bool(over) and arrived - over <= promised)):
            found[i] += value
    got = {r[0]: tuple(r)[1:] for r in seller_delays(t).collect()}
    assert got == {s: (n, missed, cents(Decimal(sec) / missed / 3600) if missed else None, late, own) for s, (n, missed, sec, late, own) in expected.items()}
    assert any(r[-1] for r in got.values())


def test_cube_equals_a_plain_version(t):
    segment = {r["customer_unique_id"]: r["customer_segment"] for r in rfm_segment_table(t).collect()}
    paid, scores = defaultdict(list), defaultdict(list)
    for r in t.payments.collect():
        paid[r["order_id"]].append((r["payment_type"], r["payment_value"]))
    for r in t.reviews.where("review_score is not null").collect():
        scores[r["order_id"]].append(r["review_score"])
    cells = defaultdict(list)
    for r in scoped_orders(t).collect():
        if r["order_id"] in paid:
            own = segment.get(r["customer_unique_id"])
            month = r["order_purchase_timestamp"].date().replace(day=1)
            types = {kind for kind, _ in paid[r["order_id"]]}
            for cell in product((None, month), ("All", r["customer_state"]), {"All", own} - {None}, {"All", *types}):
                cells[cell].append(r)
    expected = {}
    for cell, orders in cells.items():
        revenue = sum(v for r in orders for _, v in paid[r["order_id"]])
        given = [s for r in orders for s in scores[r["order_id"]]]
        people = {r["customer_unique_id"] for r in orders} - {None}
        expected[cell] = revenue, len(orders), len(people), cents(revenue / len(orders)), cents(Decimal(sum(given)) / len(given) if given else 0)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in dashboard_cube(t).collect()} == expected


def test_cube_row_is_the_filtered_report(t):
    row = dashboard_cube(t).where("month is not null and state != 'All' and segment != 'All' and payment_type != 'All'").orderBy(F.desc("total_orders")).first()
    last = (row["month"] + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    f = OrderFilter(row["month"], last, row["state"], row["segment"], row["payment_type"])
    assert tuple(R.executive_kpis(t, f, count_once=True).first()) == tuple(row)[4:]


def plain_cities(t):
    """Rows of city_sales."""
    names, place_of, sellers = defaultdict(Counter), {}, Counter()
    for table, prefix in ((t.customers, "customer"), (t.sellers.distinct(), "seller"), (t.geolocation.distinct(), "geolocation")):
        for r in table.collect():
            place = r[f"{prefix}_state"], r[f"{prefix}_zip_code_prefix"]
            name = (r[f"{prefix}_city"] or "").strip().lower()
            if name:
                names[place][name] += 1
            if prefix == "customer":
                place_of[r["customer_id"]] = place
            sellers[place] += prefix == "seller"
    root = {place: place for place in names}

    def find(place):
        while root[place] != place:
            place = root[place]
        return place

    first = {}
    for place, found in names.items():
        for name in found:
            bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
            root[find(place)] = find(first.setdefault((place[0], bare), place))
    spelt, customers, sold, spent = defaultdict(Counter), Counter(place_of.values()), Counter(), Counter()
    order_of = {r["order_id"]: r["customer_id"] for r in scoped_orders(t).collect()}
    for r in t.payments.collect():
        if r["order_id"] in order_of:
            spent[place_of[order_of[r["order_id"]]]] += r["payment_value"]
    totals = defaultdict(lambda: [0, 0, Decimal(0)])
    for place, found in names.items():
        spelt[find(place)] += found
        for i, measure in enumerate((customers, sellers, spent)):
            totals[find(place)][i] += measure[place]
    return Counter((city[0], min(found, key=lambda n: (-found[n], n)), len(found), *totals[city]) for city, found in spelt.items())


def test_cities_equal_a_plain_version(t):
    got = city_sales(t).collect()
    assert Counter(map(tuple, got)) == plain_cities(t)
    assert any(r["spellings"] > 2 for r in got)


def test_cities_are_linked_through_others(spark):
    # Made-up places: 1 and 2 share a name but for its accent, 2 and 3 another one; 4 lies in another state, 5 has no name.
    customers = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n" + "\n".join(
        ["a,a,1, São João ,SP", "b,b,2,sao joao,SP", "c,c,2,S. Joao,SP", "d,d,3,s. joao,SP", "e,e,3,,SP", "f,f,4,sao joao,RJ", "g,g,5,,SP"]
    )
    sellers = "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns,3,,SP"
    raw = raw_tables(spark, EDGE | {"customers": customers, "sellers": sellers, "geolocation": "geolocation_city"})
    got = {tuple(r) for r in city_sales(tables_from_raw(raw)).collect()}
    assert got == {("SP", "s. joao", 3, 5, 1, Decimal("0.00")), ("RJ", "sao joao", 1, 1, 0, Decimal("0.00"))}


def test_forecast_beats_the_recent_mean(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    months = scoped_orders(t).select("order_id", F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("month"))
    sold = Counter()
    for r in R.item_categories(t).join(months, "order_id").groupBy("category", "month").agg(F.sum("items").alias("n")).collect():
        sold[r["category"], r["month"]] += r["n"]
    past, coming = ([dt.date(2023, m, 1) for m in months] for months in ((3, 4, 5), (6, 7, 8)))
    rows = demand_forecast(t, "2023-05-31").collect()
    assert {(r["category"], r["month"]) for r in rows} == {(c, m) for c, first in sold if first <= past[-1] for m in coming}
    assert sum(sold[r["category"], r["month"]] for r in rows) >= 5000 and min(r["forecast"] for r in rows) >= 0
    error = sum(abs(r["forecast"] - sold[r["category"], r["month"]]) for r in rows)
    plain = sum(abs(sum(sold[r["category"], m] for m in past) / 3 - sold[r["category"], r["month"]]) for r in rows)
    assert error < plain


def test_forecast_cannot_see_later_orders(t):
    known = t.with_tables(orders=t.orders.where("order_purchase_timestamp < timestamp_ntz'2023-06-01'"))
    one, other = ({(r[0], r[1]): r[2] for r in demand_forecast(x, "2023-05-31").collect()} for x in (t, known))
    assert one.keys() == other.keys() and all(one[k] == pytest.approx(other[k]) for k in one)
    assert demand_forecast(t, "2000-01-31").count() == 0


def shortest(value):
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return None if value is None else str(value)


def test_changes_equal_a_plain_version(spark, data_dir):
    earlier, later = ({n: read_raw_table(spark, f"{data_dir}/odd", n, p + n) for n in RECORD_KEYS} for p in ("", "later_"))
    expected = Counter()
    for name, keys in RECORD_KEYS.items():
        old, new = defaultdict(set), defaultdict(set)
        for rows, found in ((earlier[name], old), (later[name], new)):
            for r in rows.collect():
                key = tuple(r[k] for k in keys)
                found[tuple(r) if None in key else key].add(tuple(r))
        for key, rows in new.items():
            label = None if None in key else "/".join(map(str, key))
            if key not in old:
                expected[name, label, "new", None, None, None] += 1
            elif len(rows) > 1 or len(old[key]) > 1:
                expected[name, label, "ambiguous", None, None, None] += 1
            else:
                for column, a, b in zip(earlier[name].columns, *old[key], *rows):
                    if a != b:
                        expected[name, label, "changed", column, shortest(a), shortest(b)] += 1
    assert Counter(map(tuple, export_changes(earlier, later).collect())) == expected
    assert {k[2] for k in expected} >= {"new", "changed"}


def test_changes_of_odd_records(spark):
    # Made-up records: k1 changes, k2 has two versions, k3 is the same, k4 is new; one row without a key is known.
    kind = "k string, size double, note string"
    earlier = spark.createDataFrame([("k1", 250.0, None), ("k2", 1.0, "a"), ("k3", None, "b"), (None, 1.0, "x"), ("k5", 1.0, "gone")], kind)
    later = spark.createDataFrame([("k1", 12345678.5, ""), ("k2", 1.0, "a"), ("k2", 1.0, "b"), ("k3", None, "b"), ("k3", None, "b"), ("k4", 1.0, "c"), (None, 1.0, "x"), (None, 2.0, "x"), (None, 2.0, "x")], kind)
    got = Counter(map(tuple, table_changes(earlier, later, ["k"]).collect()))
    assert got == Counter([
        ("k1", "changed", "size", "250", "12345678.5"), ("k1", "changed", "note", None, ""),
        ("k2", "ambiguous", None, None, None), ("k4", "new", None, None, None), (None, "new", None, None, None),
    ])


def test_order_status_follows_the_latest_version(spark, data_dir, scratch):
    parts = {"early": read_raw_table(spark, f"{data_dir}/odd", "shop_orders"), "late": read_raw_table(spark, f"{data_dir}/odd", "shop_orders", "later_shop_orders")}
    where = f"{scratch}/early", f"{scratch}/late", f"{scratch}/result", f"{scratch}/checkpoint"
    # The later export lands first, and half of the earlier one only after a restart.
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    parts["late"].repartition(2).write.parquet(where[1])
    parts["early"].where(half).repartition(2).write.parquet(where[0])
    stream_order_status(spark, *where, max_files_per_trigger=1)
    parts["early"].where(~half).unionByName(parts["early"].limit(50)).write.mode("append").parquet(where[0])
    got = {r["order_status"]: (r["orders"], r["oldest_purchase"]) for r in stream_order_status(spark, *where).collect()}
    current = {r["order_id"]: r for name in ("early", "late") for r in tables_from_raw({"shop_orders": parts[name]}).orders.collect()}
    expected = defaultdict(list)
    for r in current.values():
        expected[r["order_status"]].append(r["order_purchase_timestamp"])
    assert got == {status: (len(times), min(filter(None, times), default=None)) for status, times in expected.items()}
