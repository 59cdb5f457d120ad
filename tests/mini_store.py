"""A hand-written four-order store whose every figure can be worked out by hand.

Names, orders and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from chandlery.sources.tables import Tables

ORDERS_SCHEMA = (
    "id long, order_number string, channel string, customer_id long, salesperson_id long, location_id long, "
    "status string, subtotal decimal(12,2), discount_amount decimal(12,2), total decimal(12,2), "
    "placed_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
)
ITEMS_SCHEMA = (
    "id long, order_id long, product_variant_id long, quantity int, unit_price decimal(10,2), "
    "icms_rate decimal(6,2), ipi_rate decimal(6,2), line_total decimal(12,2)"
)


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + " 10:00:00")


class MiniTables(Tables):
    """``Tables`` over in-memory frames instead of a folder."""

    def __init__(self, spark, frames):
        super().__init__(spark, "<memory>")
        self._cache.update(frames)


def mini_store(spark) -> MiniTables:
    orders = [
        (1, 1, "pos", "paid", "100.00", "2024-01-01"),
        (2, 1, "pos", "cancelled", "50.00", "2024-01-08"),
        (3, 2, "pos", "paid", "120.00", "2024-01-02"),
        (4, 3, "ecommerce", "paid", "75.00", "2024-01-14"),
    ]
    o = spark.createDataFrame(
        [
            (i, f"N{i}", ch, c, None, 1, st, D(t), D("0.00"), D(t), _ts(d), _ts(d), _ts(d))
            for i, c, ch, st, t, d in orders
        ],
        ORDERS_SCHEMA,
    )
    items = [
        (1, 1, 100, 2, "10.00", "20.00"),
        (2, 1, 110, 4, "20.00", "80.00"),
        (3, 2, 101, 5, "10.00", "50.00"),
        (4, 3, 100, 6, "10.00", "60.00"),
        (5, 3, 120, 2, "30.00", "60.00"),
        (6, 4, 110, 1, "15.00", "15.00"),
        (7, 4, 100, 6, "10.00", "60.00"),
    ]
    it = spark.createDataFrame(
        [(i, o_, v, q, D(p), D("0"), D("0"), D(lt)) for i, o_, v, q, p, lt in items], ITEMS_SCHEMA
    )
    products = spark.createDataFrame(
        [(10, "A", 1), (11, "B", 2), (12, "A", 2), (13, "C", 1)], "id long, name string, category_id long"
    )
    variants = spark.createDataFrame(
        [(100, 10, D("4.00")), (101, 10, D("5.00")), (110, 11, D("10.00")), (120, 12, D("20.00")), (130, 13, D("1.00"))],
        "id long, product_id long, cost_price decimal(10,2)",
    )
    categories = spark.createDataFrame(
        [(1, "Cat One", None), (2, "Cat Two", None)], "id long, name string, parent_category_id long"
    )
    customers = spark.createDataFrame(
        [(1, "Ana"), (2, "Bruno"), (3, "Caio"), (4, "Dora")], "id long, legal_name string"
    )
    returns = spark.createDataFrame(
        [(1, 1, D("1.000"), D("10.00")), (2, 5, D("1.000"), D("30.00")), (3, 2, D("0.500"), D("20.00"))],
        "id long, order_item_id long, quantity decimal(10,3), unit_refund_amount decimal(10,2)",
    )
    return MiniTables(
        spark,
        {
            "store_orders": o,
            "order_items": it,
            "products": products,
            "product_variants": variants,
            "categories": categories,
            "customers": customers,
            "return_items": returns,
        },
    )
