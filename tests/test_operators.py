"""Operators checked against brute-force versions on small inputs built here,
including odd rows (heavy users, repeats, cycles, ties, tiny tables)."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from chandlery.operators.hierarchy import hierarchy_roots
from chandlery.operators.quantiles import approx_quartiles, exact_quantiles
from chandlery.plans import forecast, recommend
from chandlery.session import materialize
from chandlery.sources.tables import Tables
from conftest import data_root
from mini_store import ITEMS_SCHEMA, ORDERS_SCHEMA, MiniTables


def _golden(spark, units_by_month):
    orders, items = [], []
    for i, (month, units) in enumerate(units_by_month.items(), start=1):
        ts = dt.datetime.fromisoformat(month + "-15 12:00:00")
        orders.append((i, f"N{i}", "pos", 1, None, 1, "paid", D("1.00"), D("0.00"), D("1.00"), ts, ts, ts))
        items.append((i, i, 500, units, D("1.00"), D("0"), D("0"), D(units)))
    # A later sale after the end month must be ignored.
    late = dt.datetime(2026, 5, 1, 9, 0, 0)
    orders.append((99, "N99", "pos", 1, None, 1, "paid", D("1.00"), D("0.00"), D("1.00"), late, late, late))
    items.append((99, 99, 500, 1000, D("1.00"), D("0"), D("0"), D("1000.00")))
    return MiniTables(
        spark,
        {
            "store_orders": spark.createDataFrame(orders, ORDERS_SCHEMA),
            "order_items": spark.createDataFrame(items, ITEMS_SCHEMA),
            "product_variants": spark.createDataFrame([(500, 50)], "id long, product_id long"),
            "products": spark.createDataFrame([(50, "Golden"), (51, "Unsold")], "id long, name string"),
        },
    )


def test_golden_forecast(spark):
    t = _golden(spark, {"2025-10": 34, "2025-11": 60, "2025-12": 22, "2026-01": 79, "2026-02": 68, "2026-03": 60})
    args = (t.store_orders, t.order_items, t.product_variants, t.products)
    rows = forecast.demand_forecast(*args, "Golden").collect()
    assert [round(r.forecast, 2) for r in rows] == [38.67, 53.67, 56.33]
    assert [r.actual for r in rows] == [79, 68, 60]
    s = forecast.forecast_summary(*args, "Golden").first()
    assert round(s.mae, 2) == 19.44 and s.forecast_sum == 149 and s.actual_sum == 207
    trail = {r.month: r.forecast for r in forecast.trailing_mean_forecast(*args).collect()}
    assert trail["2025-10"] is None and trail["2025-11"] == 34.0 and trail["2025-12"] == 47.0
    with pytest.raises(ValueError):
        forecast.demand_forecast(*args, "Nobody")
    unsold = forecast.demand_forecast(*args, "Unsold").collect()
    assert [(r.forecast, r.actual, r.abs_error) for r in unsold] == [(None, 0, None)] * 3


def test_gap_filling_counts_empty_months(spark):
    t = _golden(spark, {"2025-10": 34, "2025-12": 22, "2026-01": 79, "2026-02": 68, "2026-03": 60})
    rows = forecast.demand_forecast(t.store_orders, t.order_items, t.product_variants, t.products, "Golden").collect()
    assert round(rows[0].forecast, 2) == 18.67


def _brute_co(pairs):
    by_user = defaultdict(set)
    for u, i in pairs:
        by_user[u].add(i)
    out = defaultdict(int)
    for items in by_user.values():
        for a in items:
            for b in items:
                if a != b:
                    out[(a, b)] += 1
    return dict(out)


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1001])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = [D(str(round(float(v), 2))) for v in rng.choice(rng.lognormal(5, 2, size=max(1, n // 3)), size=n)]
    df = spark.createDataFrame([(v,) for v in values], "total decimal(12,2)")
    r = exact_quantiles(df, "total", [0.25, 0.75], cells=10).first()
    expected = np.percentile([float(v) for v in values], [25, 75], method="linear")
    assert r.rows == n
    assert r.q0 == pytest.approx(expected[0], rel=1e-12) and r.q1 == pytest.approx(expected[1], rel=1e-12)


def test_exact_quantiles_with_most_rows_tied(spark):
    values = [D("7.25")] * 5000 + [D("-3.10"), D("7.24"), D("7.26"), D("900000000.01"), None]
    df = spark.createDataFrame([(v,) for v in values], "total decimal(12,2)")
    assert tuple(exact_quantiles(df, "total", [0.0, 0.25, 0.75, 1.0]).first()) == (5004, -3.1, 7.25, 7.25, 900000000.01)
    assert tuple(exact_quantiles(df.where("total is null"), "total", [0.5]).first()) == (0, None)


def test_single_product_lines_are_filtered_before_they_are_shuffled(spark):
    t = _golden(spark, {"2025-12": 22})
    lines = forecast._named_lines(t.store_orders, t.order_items, t.product_variants, t.products, "Golden")
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    # The plan is a tree written from the top: the deduplication stands above the variants' semi join.
    assert plan.index("Aggregate [") < plan.index("Join LeftSemi")


def test_approx_quartiles_rank_error(spark):
    values = list(range(20_000))
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(D(v),) for v in values], "total decimal(12,2)")
    r = approx_quartiles(df, "total", accuracy=10_000).first()
    n = len(values)
    for q, p in ((r.q0, 0.25), (r.q1, 0.75)):
        assert abs(q - p * (n - 1)) <= 0.001 * n


def test_hierarchy_roots_with_cycles_and_missing_parents(spark):
    nodes = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (4, 1), (5, None), (6, 99), (7, 5), (8, 7), (9, 9)],
        "id long, parent_category_id long",
    )
    got = {r.node_id: r.root_id for r in hierarchy_roots(nodes).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 5, 8: 5, 9: 9}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_most_exact_neighbours_are_found(spark, size):
    """Sampled candidates keep at least 70% of the exact five nearest, with exact cosines."""
    t = Tables(spark, os.path.join(data_root(), size))
    pairs = materialize(recommend.customer_product_interactions(t.store_orders, t.order_items, t.product_variants))
    found = {(r.anchor_id, r.product_id): r.cosine for r in recommend.approx_item_similarity(pairs, t.products).collect()}
    bought = pairs.toPandas()
    (_, user), (items, item) = (np.unique(bought[c], return_inverse=True) for c in ("customer_id", "product_id"))
    matrix = np.zeros((user.max() + 1, len(items)), np.float32)
    matrix[user, item] = 1
    buyers = matrix.sum(0).astype(float)
    cosines = (matrix.T @ matrix) / np.sqrt(np.outer(buyers, buyers))
    np.fill_diagonal(cosines, 0)
    nearest = np.argsort(-cosines.round(12), axis=1, kind="stable")[:, :5]
    exact = {(int(items[a]), int(items[b])) for a, row in enumerate(nearest) for b in row if cosines[a, b] > 0}
    place = {int(i): n for n, i in enumerate(items)}
    assert all(c == pytest.approx(cosines[place[a], place[b]]) for (a, b), c in found.items())
    assert len(exact & found.keys()) >= 0.7 * len(exact)
