"""Running stock per variant and location, checked against the sales.

The stock movements file gives signed quantities; a sale should appear there
and as an order line. Each day with either has one row with the stock at its
end and the gap between units sold and units moved out for sales.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.operators.orders import order_lines
from chandlery.plans.export_catalog import typed_stock_movements
from chandlery.session import job_folder
from chandlery.sources.tables import Tables

MOVEMENTS_FILE = "stock_movements.csv"
REQUIRED = ("id", "product_variant_id", "location_id", "movement_type", "quantity", "occurred_at", "created_at")
PLACE = ("product_variant_id", "location_id", "date")


def usable_movement() -> Column:
    """Whether a movement line is well formed and has every required value."""
    usable = F.col("well_formed")
    for column in REQUIRED:
        usable = usable & F.col(column).isNotNull()
    return usable


def first_movements(checked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the usable movements; of lines that share an id the first counts."""
    first = F.min_by(F.struct(*columns), "line_no")
    return checked.where(usable_movement()).groupBy("id").agg(first.alias("m")).select("m.*")


def movements(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every usable movement of the export, one row per id."""
    return first_movements(typed_stock_movements(lines.where(F.col("file_name") == MOVEMENTS_FILE)), columns)


def stock_on_hand(lines: DataFrame, orders: DataFrame, items: DataFrame, quarantine: str) -> DataFrame:
    """One row per variant, location and day with a movement or a sale:
    ``moved`` and ``on_hand`` (the day's and the running quantity),
    ``moved_sales`` (units moved out for sales), ``sold`` (units on order
    lines) and ``sales_gap``, their difference.

    Movement lines that are malformed or lack a required value are written to
    the new folder ``quarantine``. Of lines that share an id the first counts.
    """
    checked = typed_stock_movements(lines.where(F.col("file_name") == MOVEMENTS_FILE))
    checked.where(~usable_movement()).select("file_name", "line_no", "line").write.parquet(quarantine)

    moves = first_movements(checked, ["product_variant_id", "location_id", "movement_type", "quantity", "occurred_at"])
    moves = moves.groupBy("product_variant_id", "location_id", F.to_date("occurred_at").alias("date")).agg(
        F.sum("quantity").alias("moved"),
        F.sum(F.when(F.col("movement_type") == "sale", -F.col("quantity"))).alias("moved_sales"),
        F.lit(None).cast("bigint").alias("sold"),
    )
    sales = order_lines(orders, items, ["placed_at", "location_id"], ["product_variant_id", "quantity"])
    sales = sales.groupBy("product_variant_id", "location_id", F.to_date("placed_at").alias("date")).agg(
        F.lit(None).cast("decimal(22,3)").alias("moved"),
        F.lit(None).cast("decimal(22,3)").alias("moved_sales"),
        F.sum("quantity").alias("sold"),
    )
    days = moves.unionByName(sales).groupBy(*PLACE).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("moved", "moved_sales", "sold")]
    )
    # Days are already summed up, so a place has no more rows than the calendar.
    so_far = Window.partitionBy("product_variant_id", "location_id").orderBy("date")
    return days.select(
        *PLACE,
        F.col("moved").cast("decimal(22,3)").alias("moved"),
        F.sum("moved").over(so_far).cast("decimal(22,3)").alias("on_hand"),
        F.col("moved_sales").cast("decimal(22,3)").alias("moved_sales"),
        F.col("sold").cast("bigint").alias("sold"),
        (F.col("sold") - F.col("moved_sales")).cast("decimal(23,3)").alias("sales_gap"),
    )


def stock_on_hand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock by day over all movements and sales; each run has a quarantine folder of its own."""
    t = Tables(spark, data_dir)
    quarantine = f"{job_folder(spark, 'stock_on_hand', data_dir)}/quarantine-{uuid.uuid4().hex}"
    return stock_on_hand(t.export_lines, t.store_orders, t.order_items, quarantine)
