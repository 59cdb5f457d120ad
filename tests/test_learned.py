"""Bundles, segments, seasonal forecasts and the recommender's backtest, on made-up orders and the given tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import combinations
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.plans import bundles, customer_recommendations, forecast, retention, seasonal
from chandlery.session import materialize
from chandlery.sources.tables import Tables
from conftest import data_root


def store(spark, baskets: list[tuple]):
    """Orders and lines from (customer, day, products); variant ids are ten times the product's."""
    orders = [(i, c, day, day) for i, (c, day, _) in enumerate(baskets)]
    items = [(100 * i + n, i, 10 * p) for i, (_, _, own) in enumerate(baskets) for n, p in enumerate(own)]
    products = sorted({p for _, _, own in baskets for p in own})
    return (
        spark.createDataFrame(orders, "id long, customer_id long, placed_at timestamp_ntz, updated_at timestamp_ntz"),
        spark.createDataFrame(items, "id long, order_id long, product_variant_id long"),
        spark.createDataFrame([(10 * p, p) for p in products], "id long, product_id long"),
    )


def test_bundles_equal_counts_of_all_sets(spark):
    draw, day = random.Random(2), dt.datetime(2024, 1, 1)
    baskets = [tuple(draw.choices([1, 2, 3, 4, 5, 6], [8, 7, 6, 2, 1, 1], k=draw.randint(1, 5))) for _ in range(200)]
    expected = {}
    for size in range(1, 7):
        for products in combinations(range(1, 7), size):
            expected[products] = sum(set(products) <= set(b) for b in baskets)
    # Both thresholds lie exactly on the count of some set.
    least = sorted(n for products, n in expected.items() if len(products) == 2)[8]
    tables = store(spark, [(1, day, b) for b in baskets])
    for min_share, min_orders in ((least / 200, 1), (0.001, least)):
        found = bundles.frequent_product_bundles(*tables, min_share=min_share, min_orders=min_orders).collect()
        assert {tuple(r["products"]): (r["orders"], r["share"]) for r in found} == {
            p: (n, n / 200) for p, n in expected.items() if len(p) > 1 and n >= least
        }
        for r in found:
            assert r["lift"] == pytest.approx(r["share"] / prod(expected[(p,)] / 200 for p in r["products"]))


def test_segments_explain_half_of_the_spread(spark):
    segments = retention.customer_segments_job(spark, os.path.join(data_root(), "sf0.01"))
    rows = retention.scaled_figures(segments).collect()
    points, own = np.array([r["scaled"] for r in rows]), np.array([r["segment"] for r in rows])
    inside = sum(((points[own == s] - points[own == s].mean(axis=0)) ** 2).sum() for s in set(own))
    assert inside <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    tickets = [np.mean([r["average_ticket"] for r in rows if r["segment"] == s]) for s in (1, 2, 3, 4)]
    assert tickets == sorted(tickets, reverse=True)


def test_seasonal_forecast_beats_the_moving_average_and_looks_only_back(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    series = materialize(forecast.monthly_units(t.store_orders, t.order_items, t.product_variants, t.products))
    found, errors = seasonal.seasonal_demand_forecast(series)
    error = errors.first()
    assert error["rmse"] <= error["moving_average_rmse"]
    later = series.withColumn("units", F.when(F.col("month_date") >= "2026-02-01", F.col("units") * 9 + 5).otherwise(F.col("units")))
    changed, _ = seasonal.seasonal_demand_forecast(later)
    early = F.col("month") <= "2026-02"
    columns = ["product_name", "month", "forecast"]
    assert found.where(early).select(columns).exceptAll(changed.where(early).select(columns)).isEmpty()
    assert found.where("forecast is null or forecast >= 0").count() == found.count()


def test_later_purchases_change_no_recommendation(spark):
    before, after = dt.datetime(2025, 12, 31, 23), dt.datetime(2026, 1, 1)
    # Customer 3 bought 1 and should be shown 2; 9 is the most bought product.
    history = [(1, before, (1, 2, 9)), (2, before, (1, 2)), (3, before, (1,)), (4, before, (9, 8)), (5, before, (9,)), (6, before, (9,))]
    later = [(3, after, (2,)), (7, after, (1, 8))]
    crowd = [(c, after, (1, 8)) for c in range(20, 40)]
    for extra in ([], crowd):
        row = customer_recommendations.recommendation_backtest(*store(spark, history + later + extra), top=1).first()
        assert tuple(row) == (1, 1, 1.0, 0, 0.0)
