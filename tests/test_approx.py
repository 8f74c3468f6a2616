"""Approximate summaries against exact answers, within their stated error."""

import math

import pytest

from ledgerlake.plans import reports
from ledgerlake.plans.sql_fragments import SALES
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_products_by_seller(spark, dataset):
    folder = data_dir(dataset)
    got = {r.seller_id: r.approx_products for r in reports.approx_distinct_products_by_seller(spark, folder).collect()}
    exact = dict(duck(folder, f"SELECT seller_id, count(DISTINCT product_id) FROM ({SALES}) WHERE seller_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"))
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_distinct_sellers(spark, dataset):
    folder = data_dir(dataset)
    got = {r.sale_day: r.approx_sellers for r in reports.approx_daily_distinct_sellers(spark, folder).collect()}
    exact = dict(duck(folder, f"SELECT sale_day, count(DISTINCT seller_id) FROM ({SALES}) WHERE seller_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1"))
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_revenue_quantiles_by_category(spark, dataset):
    folder = data_dir(dataset)
    got = {r.category: (r.p50, r.p90, r.p99) for r in reports.approx_revenue_quantiles_by_category(spark, folder).collect()}
    groups = {}
    for category, rev in duck(folder, f"SELECT category, revenue FROM ({SALES}) WHERE revenue IS NOT NULL"):
        groups.setdefault(category, []).append(rev)
    assert got.keys() == groups.keys()
    for category, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[category]):
            target = math.ceil(q * n)
            rank = sum(1 for x in values if x <= v)
            exact_value = values[max(target, 1) - 1]
            ok_rank = v in values and abs(rank - target) <= 0.01 * n
            ok_value = abs(v - exact_value) <= 0.05 * abs(exact_value)
            assert ok_rank or ok_value, (category, q, v, exact_value)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_hitters(spark, dataset):
    folder = data_dir(dataset)
    got = {r.product_id: r.approx_share for r in reports.approx_heavy_hitter_products(spark, folder).collect()}
    rows = duck(folder, f"SELECT product_id, count(*) / sum(count(*)) OVER () FROM ({SALES}) WHERE product_id IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    assert {p for p, s in exact.items() if s >= 0.01} <= got.keys()
    assert all(exact[p] >= 0.009 and abs(s - exact[p]) <= 0.001 for p, s in got.items())
