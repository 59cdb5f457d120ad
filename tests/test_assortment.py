"""The assortment review against plain sums over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal as D

from chandlery.plans.assortment import assortment_review_job, revenue_classes
from chandlery.plans.stock import movements
from chandlery.plans.sql_common import DISTINCT_LINES, LATEST_ORDERS
from chandlery.sources.tables import Tables
from conftest import data_root
from oracle import duckdb_over


def plain_classes(revenues: dict[int, D]) -> dict[int, str]:
    total, before, classes = sum(revenues.values()), D(0), {}
    for key in sorted(revenues, key=lambda k: (-revenues[k], k)):
        share = "A" if before < D("0.80") * total else "B" if before < D("0.95") * total else "C"
        classes[key] = share if revenues[key] else "C"
        before += revenues[key]
    return classes


def test_classes_end_exactly_at_their_limits(spark):
    for amounts in ([80, 15, 5, 0], [40, 40, 10, 5, 5, 0, 0], [1] * 40, [0, 0], [7]):
        revenues = {i: D(a) for i, a in enumerate(amounts)}
        rows = spark.createDataFrame(list(revenues.items()), "id long, revenue decimal(22,2)")
        assert {r["id"]: r["revenue_class"] for r in revenue_classes(rows, "id").collect()} == plain_classes(revenues)


def test_whole_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    as_of = dt.datetime(2026, 1, 1)
    sales = duckdb_over(data_dir).execute(f"""
        WITH {LATEST_ORDERS}, {DISTINCT_LINES}, s AS (
            SELECT product_variant_id, max(placed_at) AS last,
                sum(line_total) FILTER (WHERE placed_at >= TIMESTAMP '2025-01-01') AS revenue
            FROM l JOIN o ON o.id = l.order_id WHERE placed_at < TIMESTAMP '2026-01-01' GROUP BY 1)
        SELECT v.id, v.cost_price, coalesce(s.revenue, 0), CAST(s.last AS DATE)
        FROM product_variants v LEFT JOIN s ON s.product_variant_id = v.id""").fetchall()
    stock = {}
    for r in movements(Tables(spark, data_dir).export_lines, ["product_variant_id", "quantity", "occurred_at"]).collect():
        if r["occurred_at"] < as_of:
            stock[r["product_variant_id"]] = stock.get(r["product_variant_id"], D(0)) + r["quantity"]
    classes = plain_classes({i: revenue for i, _, revenue, _ in sales})
    expected = {
        i: (revenue, classes[i], last, stock.get(i, D(0)), (max(stock.get(i, D(0)), D(0)) * cost).quantize(D("0.01"), ROUND_HALF_UP))
        for i, cost, revenue, last in sales
    }
    assert {r[0]: tuple(r)[1:] for r in assortment_review_job(spark, data_dir).collect()} == expected
    assert set(classes.values()) == {"A", "B", "C"}
