"""Upsert of the orders export: idempotent, older versions ignored, newer win."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from chandlery.plans.upsert import orders_latest_version
from chandlery.sources.publish import published_versions, read_published
from mini_store import ORDERS_SCHEMA


def _o(i, status, total, updated):
    ts = dt.datetime(2024, 1, 1, 10, 0, 0)
    return (i, f"N{i}", "pos", 1, None, 1, status, D(total), D("0.00"), D(total), ts, ts, dt.datetime.fromisoformat(updated))


def _rows(df):
    return sorted((r.id, r.status, str(r.total), str(r.updated_at)) for r in df.collect())


def test_upsert_keeps_latest_and_is_idempotent(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "orders")
    first = spark.createDataFrame(
        [_o(1, "paid", "10.00", "2024-01-01 10:00:00"), _o(1, "paid", "10.00", "2024-01-01 10:00:00"),
         _o(2, "paid", "20.00", "2024-01-01 10:00:00"), _o(2, "cancelled", "0.00", "2024-01-03 10:00:00")],
        ORDERS_SCHEMA,
    )
    once = _rows(orders_latest_version(first, target))
    assert once == [(1, "paid", "10.00", "2024-01-01 10:00:00"), (2, "cancelled", "0.00", "2024-01-03 10:00:00")]
    assert _rows(orders_latest_version(first, target)) == once
    older = spark.createDataFrame([_o(2, "paid", "20.00", "2024-01-01 10:00:00")], ORDERS_SCHEMA)
    assert _rows(orders_latest_version(older, target)) == once
    newer = spark.createDataFrame([_o(1, "cancelled", "0.00", "2024-02-01 00:00:00"), _o(3, "draft", "5.00", "2024-02-01 00:00:00")], ORDERS_SCHEMA)
    after = _rows(orders_latest_version(newer, target))
    assert after == [(1, "cancelled", "0.00", "2024-02-01 00:00:00"), (2, "cancelled", "0.00", "2024-01-03 10:00:00"),
                     (3, "draft", "5.00", "2024-02-01 00:00:00")]
    assert len(published_versions(spark, target)) == 4
    assert _rows(read_published(spark, target, "store_orders")) == after


def test_versions_sort_in_creation_order():
    from chandlery.sources.publish import new_version

    made = []
    for _ in range(200):
        made.append(new_version(after=made[-1] if made else None))
    assert made == sorted(made) and len(set(made)) == len(made)
    import time

    ahead = f"{time.time_ns() + 10**9:020d}-ffffffff"  # a version written by a clock one second ahead
    nxt = new_version(after=ahead)
    assert int(nxt.split("-")[0]) == int(ahead.split("-")[0]) + 1
