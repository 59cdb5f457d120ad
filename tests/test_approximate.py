"""Approximate profiles checked against exact values within their error bounds."""

from __future__ import annotations

import os
import random

import duckdb
from chandlery.plans import quality
from chandlery.sources.tables import Tables
from conftest import data_root
from oracle import duckdb_over


def test_monthly_distinct_buyers_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r.month: (r.orders, r.buyers) for r in quality.approx_monthly_distinct_buyers(Tables(spark, folder).store_orders).collect()}
    con = duckdb_over(folder)
    exact = con.execute(
        "WITH o AS (SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) "
        "SELECT strftime(placed_at, '%Y-%m'), count(*), count(DISTINCT customer_id) FROM o GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, orders, buyers in exact:
        assert got[month][0] == orders
        assert abs(got[month][1] - buyers) <= 0.05 * buyers


def test_approx_fences_follow_their_quartiles(spark):
    folder = os.path.join(data_root(), "sf0.01")
    r = quality.approx_order_total_outliers(Tables(spark, folder).store_orders).first()
    totals = sorted(float(v[0]) for v in duckdb.sql(f"SELECT total FROM '{folder}/store_orders.parquet'").fetchall())
    n = len(totals)
    assert r.rows == n
    for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
        ranks = [i for i, v in enumerate(totals) if v == q]
        assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.001 * n
    assert r.iqr == r.q3 - r.q1
    assert r.lower_fence == r.q1 - 1.5 * r.iqr and r.upper_fence == r.q3 + 1.5 * r.iqr
    assert r.outliers == sum(1 for v in totals if v < r.lower_fence or v > r.upper_fence)
    assert r.share == r.outliers / n
