"""Sold units traced to their receipts, against a plain first-in-first-out loop."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from chandlery.plans import lot_costs
from chandlery.sources.tables import Tables
from conftest import data_root


def plain(lots: list[tuple], sales: list[tuple]) -> dict[tuple, D]:
    """Units per (line, lot) from lots (id, variant, at, quantity) and sales of the same form."""
    left = defaultdict(list)
    for lot_id, variant, at, quantity in sorted(lots, key=lambda r: (r[2], r[0])):
        left[variant].append([lot_id, at, D(quantity)])
    taken = {}
    for line, variant, at, quantity in sorted(sales, key=lambda r: (r[2], r[0])):
        open_units = D(quantity)
        for lot in left[variant]:
            if lot[1] <= at and lot[2] and open_units:
                taken[line, lot[0]] = units = min(open_units, lot[2])
                lot[2] -= units
                open_units -= units
        left[variant] = [lot for lot in left[variant] if lot[2]]
        if open_units:
            taken[line, None] = open_units
    return taken


def by_line_and_lot(result) -> dict[tuple, D]:
    rows = result.collect()
    assert all((r["lot_id"] is None) == (r["currency"] is None) for r in rows)
    found = {(r["order_item_id"], r["lot_id"]): r["units"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("lot_units", [8, 40, 2500])
def test_random_sales_and_lots(spark, lot_units):
    """Scarce, matching and plentiful stock, with equal times, over several months."""
    random = np.random.default_rng(lot_units)

    def at() -> dt.datetime:
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=int(random.integers(0, 100)))

    lots = [(i, int(random.integers(1, 4)), at(), D(int(random.integers(1, lot_units * 1000))) / 1000) for i in range(60)]
    sales = [(i, int(random.integers(1, 5)), at(), int(random.integers(1, 30))) for i in range(300)]
    files = {
        "goods_receipt_items-1.csv": ["id,goods_receipt_id,purchase_order_item_id,quantity_received"]
        + [f"{i},{i},{i},{quantity}" for i, _, _, quantity in lots] + ["900,1,1,0", "901,1,1,-5"],
        "goods_receipts-1.csv": ["id,received_at"] + [f"{i},{when}" for i, _, when, _ in lots],
        "purchase_order_items-1.csv": ["id,purchase_order_id,product_variant_id,unit_cost"] + [f"{i},1,{v},2.50" for i, v, _, _ in lots],
        "purchase_orders-1.csv": ["id,currency", "1,BRL"],
    }
    files = spark.createDataFrame([(n, "\n".join(rows) + "\n") for n, rows in files.items()], "file_name string, content string")
    orders = spark.createDataFrame([(i, when, when) for i, _, when, _ in sales] * 2, "id long, placed_at timestamp_ntz, updated_at timestamp_ntz")
    items = spark.createDataFrame([(i, i, v, q) for i, v, _, q in sales] * 2, "id long, order_id long, product_variant_id long, quantity int")
    assert by_line_and_lot(lot_costs.sales_lot_costs(files, orders, items)) == plain(lots, sales)


def test_whole_tables(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    lots = [(r["lot_id"], r["product_variant_id"], r["at"], r["quantity"]) for r in lot_costs.received_lots(t.purchasing_files).collect()]
    placed = {}
    for r in t.store_orders.select("id", "updated_at", "placed_at").collect():
        placed[r["id"]] = max(placed.get(r["id"], r[1:]), r[1:])
    lines = {r["id"]: r for r in t.order_items.select("id", "order_id", "product_variant_id", "quantity").collect()}
    sales = [(i, r["product_variant_id"], placed[r["order_id"]][1], r["quantity"]) for i, r in lines.items() if r["order_id"] in placed and r["quantity"] > 0]
    found = by_line_and_lot(lot_costs.sales_lot_costs(t.purchasing_files, t.store_orders, t.order_items))
    assert found == plain(lots, sales)
    assert any(lot for _, lot in found) and any(lot is None for _, lot in found)
