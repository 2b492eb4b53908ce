"""The sketch-based variants stay within their stated error of the exact jobs."""

import pytest

from shopgauge import jobs
from shopgauge.operators.quality import measures_long
from shopgauge.plans.approx import approx_seller_profile
from shopgauge.sources.loading import deduplicated
from shopgauge.sources.tables import read_raw_tables, tables_from_raw
from tests.fixtures import EDGE, raw_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_global_kpis(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = jobs.global_kpis(spark, root).first()
    approx = jobs.approx_global_kpis(spark, root).first()
    assert approx["total_revenue"] == exact["total_revenue"]
    assert approx["average_rating"] == exact["average_rating"]
    for c in ("total_orders", "total_customers"):
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_seller_profile(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {r["seller_id"]: r for r in jobs.seller_profile(spark, root).collect()}
    approx = {r["seller_id"]: r for r in jobs.approx_seller_profile(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for sid, e in exact.items():
        a = approx[sid]
        assert a["seller_gmv"] == e["seller_gmv"]
        for c in ("total_orders", "unique_products", "unique_customers"):
            if e[c] < 100:
                assert a[c] == e[c], (sid, c, a[c], e[c])
            else:
                assert abs(a[c] - e[c]) <= 0.05 * e[c]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank_within_one_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    approx = {r["column"]: r for r in jobs.approx_impute_median(spark, root).collect()}
    exact = {r["column"]: r for r in jobs.impute_median(spark, root).collect()}
    products = deduplicated(read_raw_tables(spark, root))["products"]
    values = {}
    for r in measures_long(products).collect():
        values.setdefault(r["column"], []).append(r["value"])
    for col, row in approx.items():
        assert row["filled"] == exact[col]["filled"]
        vals = sorted(values.get(col, []))
        if not vals:
            assert row["median"] is None
            continue
        n = len(vals)
        lo = sum(v < row["median"] for v in vals)
        hi = sum(v <= row["median"] for v in vals) - 1
        assert row["median"] in vals
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n + 1


def test_seller_sketches_take_room_only_for_values_they_saw(spark, capsys):
    """Fixed registers for each seller would fill a task's memory when there are many sellers."""
    items = "\n".join(f"o{i},1,p{i % 700},s1,1.00,0.50" for i in range(3000))
    head = EDGE["order_items"].splitlines()[0]
    profile = approx_seller_profile(tables_from_raw(raw_tables(spark, EDGE | {"order_items": f"{head}\n{items}"})))
    profile.explain()
    plan = capsys.readouterr().out
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
    row = profile.where("seller_id = 's1'").first()
    assert abs(row["total_orders"] - 3000) <= 150 and abs(row["unique_products"] - 700) <= 35
    assert str(row["seller_gmv"]) == "4500.00"
