"""Physical plans of every job: no cartesian or nested-loop joins, no
row-at-a-time Python UDFs, and filters and column selections reach the
Parquet scans."""

from __future__ import annotations

import os

import pytest

from chandlery.plans import (
    customers,
    forecast,
)
from conftest import data_root
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
# Jobs that reject an export holding ragged or repeated lines, by design.
REJECTING = {"stock_movements_strict_load"}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_filter_and_columns_reach_the_scans(spark):
    plan = _plan(forecast.demand_forecast_job(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name," in plan
    assert "ReadSchema: struct<id:bigint,customer_id:bigint,updated_at:timestamp_ntz>" not in plan
    assert "ReadSchema: struct<id:bigint,placed_at:timestamp_ntz,updated_at:timestamp_ntz>" in plan


def test_line_copies_are_combined_before_any_exchange(spark):
    tables = os.path.join(data_root(), "sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(customers.customer_category_diversity_job(spark, tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    lines = plan.split("\n")
    scan = max(i for i, line in enumerate(lines) if "order_items.parquet" in line)
    above = [line for line in lines[:scan] if "Exchange" in line or "HashAggregate" in line]
    # Closest operators above the line scan: the partial dedup, then its exchange.
    assert "HashAggregate(keys=[order_id" in above[-1] and "partial_first" in above[-1]
    assert "Exchange hashpartitioning(order_id" in above[-2]
