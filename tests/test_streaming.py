"""Streaming jobs: multi-batch arrival, late rows, newer versions, repeats,
restarts and quarantine, on feeds built here (all rows made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from chandlery.streaming import order_items_monthly as M
from chandlery.streaming import orders_daily as S
from chandlery.streaming import stock_movements as SM
from mini_store import ITEMS_SCHEMA, ORDERS_SCHEMA


def _order(i, channel, total, placed, updated):
    p = dt.datetime.fromisoformat(placed)
    u = dt.datetime.fromisoformat(updated)
    return (i, f"N{i}", channel, 1, None, 1, "paid", D(total), D("0.00"), D(total), p, p, u)


def _write_batches(spark, batches, schema, folder, first=0):
    for n, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{n:03d}"))


def test_orders_daily_revenue_late_rows_versions_and_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, root = os.path.join(base, "orders"), os.path.join(base, "state")
    os.makedirs(src)
    _write_batches(
        spark,
        [
            [_order(1, "pos", "10.00", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
             _order(2, "pos", "20.00", "2024-03-01 11:00:00", "2024-03-01 11:00:00")],
            # exact repeat of order 1 and a late row for an earlier day
            [_order(1, "pos", "10.00", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
             _order(3, "ecommerce", "5.50", "2024-02-01 09:00:00", "2024-03-02 09:00:00")],
        ],
        ORDERS_SCHEMA,
        src,
    )
    S.start_orders_daily_revenue(spark, src + "/*", root, max_files_per_trigger=1).awaitTermination()
    # a newer version of order 2 moves it to another day and total; an older one of order 1 is ignored
    _write_batches(
        spark,
        [[_order(2, "ecommerce", "7.00", "2024-03-05 11:00:00", "2024-03-06 00:00:00"),
          _order(1, "pos", "99.00", "2024-03-09 10:00:00", "2024-02-01 00:00:00")]],
        ORDERS_SCHEMA,
        src,
        first=2,
    )
    S.start_orders_daily_revenue(spark, src + "/*", root, max_files_per_trigger=1).awaitTermination()
    got = sorted((str(r.date), r.channel, r.orders, str(r.revenue)) for r in S.read_orders_daily_revenue(spark, root).collect())
    assert got == [
        ("2024-02-01", "ecommerce", 1, "5.50"),
        ("2024-03-01", "pos", 1, "10.00"),
        ("2024-03-05", "ecommerce", 1, "7.00"),
    ]
    # a restart with nothing new changes nothing
    S.start_orders_daily_revenue(spark, src + "/*", root).awaitTermination()
    assert sorted((str(r.date), r.channel, r.orders, str(r.revenue)) for r in S.read_orders_daily_revenue(spark, root).collect()) == got


def test_orders_daily_revenue_follows_an_order_through_many_batches_without_python_rows(spark, capsys):
    base = tempfile.mkdtemp(prefix="stream-")
    src, root = os.path.join(base, "orders"), os.path.join(base, "state")
    os.makedirs(src)
    days = ["2024-03-01", "2024-03-02", "2024-03-03"]
    # Each batch has one newer version of order 1, beside an older one that must not count, and a new order.
    batches = [
        [_order(1, "pos", f"{n + 1}.00", f"{day} 10:00:00", f"{day} 12:00:00"),
         _order(1, "pos", "50.00", f"{day} 10:00:00", "2024-02-01 00:00:00"),
         _order(n + 2, "pos", "10.00", f"{day} 10:00:00", f"{day} 10:00:00")]
        for n, day in enumerate(days)
    ]
    _write_batches(spark, batches, ORDERS_SCHEMA, src)
    query = S.start_orders_daily_revenue(spark, src + "/*", root, max_files_per_trigger=1)
    query.awaitTermination()
    got = sorted((str(r.date), r.orders, str(r.revenue)) for r in S.read_orders_daily_revenue(spark, root).collect())
    assert got == [(days[0], 1, "10.00"), (days[1], 1, "10.00"), (days[2], 2, "13.00")]
    query.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan or "FileScan parquet" in plan
    assert "Pandas" not in plan


def test_order_items_monthly_units_counts_repeats_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, root = os.path.join(base, "items"), os.path.join(base, "state")
    os.makedirs(src)
    orders = spark.createDataFrame(
        [_order(1, "pos", "1.00", "2024-01-10 10:00:00", "2024-01-10 10:00:00"),
         _order(2, "pos", "1.00", "2024-02-10 10:00:00", "2024-02-10 10:00:00"),
         _order(2, "pos", "1.00", "2024-02-10 10:00:00", "2024-02-11 10:00:00")],
        ORDERS_SCHEMA,
    )
    variants = spark.createDataFrame([(100, 10), (101, 10), (200, 20)], "id long, product_id long")

    def line(i, order, variant, qty):
        return (i, order, variant, qty, D("1.00"), D("0"), D("0"), D(qty))

    _write_batches(
        spark,
        [[line(1, 1, 100, 2), line(2, 2, 101, 3)],
         [line(1, 1, 100, 2), line(3, 1, 200, 4), line(4, 9, 200, 8)],  # repeat; line of a missing order
         [line(5, 1, 101, 1)]],  # late line for a past month
        ITEMS_SCHEMA,
        src,
    )
    M.start_order_items_monthly_units(spark, src + "/*", orders, variants, root, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in M.read_order_items_monthly_units(spark, root).collect())
    assert got == [(10, "2024-01", 3), (10, "2024-02", 3), (20, "2024-01", 4)]


HEADER = SM.HEADER


def test_stock_movements_ingest_quarantines_and_keeps_first_line(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, root = os.path.join(base, "lines"), os.path.join(base, "state")
    os.makedirs(src)
    f = "stock_movements.csv"
    good = "{i},10,2,sale,-1.500,order_items,7,,note {n},2024-01-01 10:00:00,2024-01-01 10:05:00"
    _write_batches(
        spark,
        [
            [(f, 1, HEADER), (f, 5, good.format(i=1, n="late copy")), (f, 6, "   ")],
            [(f, 2, good.format(i=1, n="first")), (f, 3, "2,10,2,sale,abc,x,1,1,n,2024-01-01 10:00:00,2024-01-01 10:00:00"),
             (f, 4, good.format(i=3, n="other")), ("brands.csv", 1, "id,name")],
        ],
        "file_name string, line_no long, line string",
        src,
    )
    SM.start_stock_movements_ingest(spark, src + "/*", root, max_files_per_trigger=1).awaitTermination()
    rows = {r.id: r.notes for r in SM.read_stock_movements(spark, root).collect()}
    assert rows == {1: "note first", 3: "note other"}
    assert [(r.line_no) for r in SM.read_quarantine(spark, root).collect()] == [3]
    SM.start_stock_movements_ingest(spark, src + "/*", root).awaitTermination()
    assert SM.read_stock_movements(spark, root).count() == 2
