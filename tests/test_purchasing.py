"""Purchasing files: records with line breaks, all-or-nothing load, suppliers, proposals and references.

File texts, orders and movements are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from chandlery.functions.text import split_csv_fields
from chandlery.plans import purchasing
from chandlery.sources.export import csv_records
from chandlery.sources.tables import Tables
from conftest import data_root

ORDERS = "id,supplier_id,placed_at,expected_delivery_at,notes\n"
ROWS = ['1,7,2024-01-01 10:00:00,2024-01-05,"two\nlines, one ""quoted"""\n', "2,7,2024-01-02 10:00:00,,\n", '3,8,2024-01-03 10:00:00,2024-01-04,"a\r\n\r\nb"\r\n']
RECEIPTS = "id,purchase_order_id,received_at\n"
RECEIPT_ROWS = ["1,1,2024-01-06 22:00:00\n", "\n", "2,1,2024-01-09 10:00:00\n", "3,2,2024-01-03 10:00:00\n"]


def frame(spark, files: dict[str, str]):
    return spark.createDataFrame(list(files.items()), "file_name string, content string")


def test_records_keep_line_breaks_inside_quotes(spark):
    text = 'a,b\r\n1,"x\n""y"",\n"\n\n2,"never closed\n3,4\n'
    rows = csv_records(frame(spark, {"t-1.csv": text, "t-2.csv": "", "u.csv": "a"})).collect()
    assert sorted((r["file_name"], r["line_no"], r["line"]) for r in rows) == [
        ("t-1.csv", 0, "a,b"), ("t-1.csv", 1, '1,"x\n""y"",\n"'), ("t-1.csv", 2, ""), ("t-1.csv", 3, '2,"never closed\n3,4\n'),
        ("u.csv", 0, "a"),
    ]


def test_a_nul_character_ends_no_field(spark):
    line = spark.createDataFrame([('"a\0b",c\0001,"\0",\0',)], "line string")
    assert line.select(split_csv_fields(line["line"]).alias("f")).first()["f"] == ["a\0b", "c\0001", "\0", "\0"]


def parsed(data_dir: str, spark) -> dict[str, list[dict]]:
    tables = defaultdict(list)
    for r in Tables(spark, data_dir).purchasing_files.collect():
        tables[r["file_name"].split("-")[0]] += csv.DictReader(io.StringIO(r["content"], newline=""))
    return tables


def test_supplier_figures_equal_plain_sums(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    t = parsed(data_dir, spark)
    first, came, items = {}, Counter(), defaultdict(list)
    for r in t["goods_receipts"]:
        at = dt.datetime.fromisoformat(r["received_at"])
        first[r["purchase_order_id"]] = min(at, first.get(r["purchase_order_id"], at))
    for r in t["goods_receipt_items"]:
        came[r["purchase_order_item_id"]] += D(r["quantity_received"])
    for r in t["purchase_order_items"]:
        items[r["purchase_order_id"]].append((D(r["quantity_ordered"]), came[r["id"]]))
    expected = {}
    for supplier in {r["supplier_id"] for r in t["purchase_orders"]}:
        own = [r for r in t["purchase_orders"] if r["supplier_id"] == supplier]
        done = [r for r in own if r["id"] in first]
        late = [r for r in done if r["expected_delivery_at"] and str(first[r["id"]].date()) > r["expected_delivery_at"][:10]]
        days = [(first[r["id"]] - dt.datetime.fromisoformat(r["placed_at"])).total_seconds() / 86400 for r in done]
        ordered, received = (sum((i[k] for r in done for i in items[r["id"]]), D(0)) for k in (0, 1))
        mean = pytest.approx(sum(days) / len(days)) if days else None
        expected[int(supplier)] = (len(own), len(done), len(late), mean, ordered, received, pytest.approx(float(received / ordered)) if ordered else None)
    result = purchasing.supplier_delivery_performance_job(spark, data_dir).collect()
    assert {r["supplier_id"]: tuple(r)[1:] for r in result} == expected


MOVEMENTS = "id,product_variant_id,location_id,movement_type,quantity,reference_table,reference_id,employee_id,notes,occurred_at,created_at"


def export(spark, movements: list[str], offers: list[str] = ()):
    files = {"stock_movements.csv": [MOVEMENTS, *movements]}
    files["product_suppliers.csv"] = ["product_variant_id,supplier_id,last_quoted_cost,lead_time_days,is_preferred", *offers]
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def sales(spark, rows: list[tuple]):
    """Orders of one line each, from (id, variant, quantity, day); every row is there twice."""
    at = [(i, variant, quantity, dt.datetime.fromisoformat(day)) for i, variant, quantity, day in rows] * 2
    orders = spark.createDataFrame([(i, day, day) for i, _, _, day in at], "id long, placed_at timestamp_ntz, updated_at timestamp_ntz")
    items = [(10 * i, i, variant, quantity) for i, variant, quantity, _ in at]
    return orders, spark.createDataFrame(items, "id long, order_id long, product_variant_id long, quantity int")


def test_proposal_fills_the_gap_between_forecast_and_stock(spark):
    at = ",,,,,2024-03-31 23:59:59,2024-04-01 00:00:00"
    lines = export(
        spark,
        [f"1,100,1,count,2.500{at}", f"2,200,1,sale,-9{at}", f"3,300,1,count,50{at}", "4,200,1,count,99,,,,,2024-04-01 00:00:00,2024-04-01 00:00:00"],
        ["100,3,5.00,4,TRUE", "100,2,5.00,6,true", "100,1,1.00,9,FALSE", "200,4,,7,FALSE", "200,5,8.00,,FALSE"],
    )
    # Variant 100 sold 7 in three months, 200 first sold in February, 300 has enough, 400 sold too late.
    orders, items = sales(spark, [(1, 100, 3, "2024-01-05"), (2, 100, 4, "2024-03-31"), (3, 100, 9, "2023-12-31"), (4, 200, 3, "2024-02-01"),
                                  (5, 300, 5, "2024-03-01"), (6, 400, 5, "2024-04-01"), (7, 500, 1, "2023-01-01")])
    result = purchasing.purchase_proposal(lines, orders, items, month="2024-04", window=3).collect()
    assert {r["product_variant_id"]: tuple(r)[1:] for r in result} == {
        200: (1.5, D("-9.000"), 2, 5, D("8.00"), None),
    }
    result = purchasing.purchase_proposal(lines, orders, items, month="2024-04", window=4).collect()
    assert {r["product_variant_id"]: tuple(r)[1:] for r in result}[100] == (4.0, D("2.500"), 2, 2, D("5.00"), 6)


def test_references_of_movements(spark):
    orders, items = sales(spark, [(1, 100, 1, "2024-01-01"), (2, 200, 1, "2024-01-01")])
    returns = spark.createDataFrame([(5, 10), (6, 999)], "id long, order_item_id long")
    files = frame(spark, {"purchase_order_items-1.csv": "id,product_variant_id\n1,100\n", "goods_receipt_items-1.csv": "id,purchase_order_item_id\n70,1\n"})
    refs = ["orders,1", "orders,2", "orders,3", "orders,", "order_items,10", "order_items,20", "return_items,5", "return_items,6",
            "goods_receipt_items,70", "goods_receipt_items,71", "Orders,1", ",1", ","]
    lines = export(spark, [f"{i},100,1,sale,1,{ref},,,2024-01-01 00:00:00,2024-01-01 00:00:00" for i, ref in enumerate(refs)])
    result = purchasing.stock_movement_reference_check(lines, files, orders, items, returns).collect()
    assert {r["reference_table"]: tuple(r)[1:] for r in result} == {
        "orders": (4, 1, 2, 1, 1), "order_items": (2, 0, 2, 0, 1), "return_items": (2, 0, 2, 0, 1),
        "goods_receipt_items": (2, 0, 1, 1, 0), "Orders": (1, 0, None, None, None), None: (2, 1, None, None, None),
    }


def test_only_rows_that_movements_refer_to_are_compared(spark):
    orders, items = sales(spark, [(i, 100, 1, "2024-01-01") for i in range(1, 500)])
    returns = spark.createDataFrame([(i, 10 * i) for i in range(1, 500)], "id long, order_item_id long")
    files = frame(spark, {"purchase_order_items-1.csv": "id,product_variant_id\n", "goods_receipt_items-1.csv": "id,purchase_order_item_id\n"})
    refs = ["orders,7", "order_items,70", "return_items,7"]
    lines = export(spark, [f"{i},100,1,sale,1,{ref},,,2024-01-01 00:00:00,2024-01-01 00:00:00" for i, ref in enumerate(refs)])
    result = purchasing.stock_movement_reference_check(lines, files, orders, items, returns)
    assert {r["reference_table"]: r["found"] for r in result.collect()} == dict.fromkeys(["orders", "order_items", "return_items"], 1)
    plan = result._jdf.queryExecution().executedPlan().toString()
    # The ids that movements name are the side held in memory, not the sales.
    assert "ShuffledHashJoin" in plan and "LeftSemi, BuildRight" in plan
