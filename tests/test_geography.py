"""Distance bands checked against a plain Python computation on the collected rows."""

import math
from collections import defaultdict

from shopgauge.plans import geography as G
from shopgauge.plans.filters import scoped_orders
from shopgauge.sources.tables import load_tables


def _km(a, b):
    (lat1, lng1), (lat2, lng2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lng2 - lng1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * G.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _band(km):
    if km is None:
        return "unknown"
    lower = 0
    for upper in G.DISTANCE_BANDS:
        if km < upper:
            return f"{lower}-{upper} km"
        lower = upper
    return f"{lower}+ km"


def test_zip_locations_are_observed_medians(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    observed = defaultdict(set)
    for r in t.geolocation.collect():
        observed[r["geolocation_zip_code_prefix"]].add((r["geolocation_lat"], r["geolocation_lng"]))
    for r in G.zip_locations(t).collect():
        lats = sorted(p[0] for p in observed[r["zip_code_prefix"]])
        assert r["lat"] in lats and r["observations"] == len(observed[r["zip_code_prefix"]])
        below = sum(v < r["lat"] for v in lats)
        assert below <= len(lats) / 2 + 1


def test_delivery_by_distance_matches_python(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    places = {r["zip_code_prefix"]: (r["lat"], r["lng"]) for r in G.zip_locations(t).collect()}
    customer_zip = {r["customer_id"]: r["customer_zip_code_prefix"] for r in t.customers.collect()}
    seller_zip = {r["seller_id"]: r["seller_zip_code_prefix"] for r in t.sellers.collect()}
    sellers_of = defaultdict(set)
    for r in t.order_items.collect():
        sellers_of[r["order_id"]].add(r["seller_id"])
    bands = defaultdict(lambda: [0, 0])
    for o in scoped_orders(t).where("order_delivered_customer_date IS NOT NULL").collect():
        c = places.get(customer_zip.get(o["customer_id"]))
        dists = [
            _km(c, places[seller_zip[s]]) for s in sellers_of[o["order_id"]]
            if c is not None and s in seller_zip and seller_zip[s] in places
        ]
        band = _band(max(dists) if dists else None)
        bands[band][0] += 1
        est = o["order_estimated_delivery_date"]
        bands[band][1] += int(est is not None and o["order_delivered_customer_date"] > est)
    got = {r["distance_band"]: r for r in G.delivery_by_distance(t).collect()}
    assert set(got) == set(bands)
    for band, (orders, late) in bands.items():
        assert got[band]["delivered_orders"] == orders
        assert abs(float(got[band]["late_delivery_rate"]) - 100 * late / orders) <= 0.005 + 1e-9
