"""Stock on hand against hand-worked days."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from chandlery.plans.stock import stock_on_hand
from mini_store import ITEMS_SCHEMA, ORDERS_SCHEMA


def test_stock_on_hand(spark):
    header = "id,product_variant_id,location_id,movement_type,quantity,reference_table,reference_id,employee_id,notes,occurred_at,created_at"
    day1, day2 = "2024-01-01 10:00:00", "2024-01-02 10:00:00"
    # Made-up movement lines: a receipt, a sale, its repeat, one without a quantity, one too short.
    text = [
        header,
        f"1,10,2,purchase_receipt,5.000,,,,,{day1},{day1}",
        f"2,10,2,sale,-2,,,,,{day2},{day2}",
        f"2,10,2,sale,-2,,,,,{day2},{day2}",
        f"3,10,2,sale,,,,,,{day2},{day2}",
        "4,10,2,sale,-1",
    ]
    lines = spark.createDataFrame(
        [("stock_movements.csv", i, line) for i, line in enumerate(text, 1)], "file_name string, line_no long, line string"
    )
    orders, items = [], []
    for i, (day, units) in enumerate([(2, 3), (3, 1)], 1):
        at = dt.datetime(2024, 1, day, 12)
        orders.append((i, f"N{i}", "pos", 1, None, 2, "paid", D("1.00"), D("0.00"), D("1.00"), at, at, at))
        items.append((i, i, 10, units, D("1.00"), D("0"), D("0"), D(units)))
    quarantine = tempfile.mkdtemp(prefix="stock-") + "/left-out"
    got = stock_on_hand(
        lines, spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(items * 2, ITEMS_SCHEMA), quarantine
    )
    assert [tuple(map(str, r)) for r in got.orderBy("date").collect()] == [
        ("10", "2", "2024-01-01", "5.000", "5.000", "0.000", "0", "0.000"),
        ("10", "2", "2024-01-02", "-2.000", "3.000", "2.000", "3", "1.000"),
        ("10", "2", "2024-01-03", "0.000", "3.000", "0.000", "1", "1.000"),
    ]
    assert sorted(r.line_no for r in spark.read.parquet(quarantine).collect()) == [5, 6]
