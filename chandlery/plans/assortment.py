"""Which variants to keep, clear or drop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.operators.orders import order_lines
from chandlery.plans.stock import movements
from chandlery.sources.tables import Tables

REVIEW_DATE, REVIEW_MONTHS = dt.date(2026, 1, 1), 12
# Shares of all revenue at which classes A and B end.
CLASS_LIMITS = ("0.80", "0.95")


def revenue_classes(revenues: DataFrame, key: str) -> DataFrame:
    """Add ``revenue_class``: A for the rows that lead up to 80% of all ``revenue``,
    from the largest down, B up to 95%, C for the rest and for rows without revenue.
    Equal revenues are ordered by ``key``.

    Rows are summed up in bands of similar revenue first, so no task sorts them all.
    """
    banded = revenues.withColumn("band", F.when(F.col("revenue") > 0, F.floor(F.log2(F.col("revenue").cast("double")) * 16)))
    # Under a thousand rows, whatever the number of variants.
    bands = banded.groupBy("band").agg(F.sum("revenue").alias("held"))
    larger = Window.orderBy(F.desc_nulls_last("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("band", F.sum("held").over(larger).alias("above"), F.sum("held").over(Window.partitionBy()).alias("all"))
    in_band = Window.partitionBy("band").orderBy(F.desc("revenue"), key).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("above", F.lit(0)) + F.coalesce(F.sum("revenue").over(in_band), F.lit(0))
    a, b = (F.col("all") * F.lit(limit).cast("decimal(3,2)") for limit in CLASS_LIMITS)
    earning = banded.where("band is not null").join(F.broadcast(bands), "band")
    classed = earning.withColumn("revenue_class", F.when(before < a, "A").when(before < b, "B").otherwise("C"))
    without = banded.where("band is null").withColumn("revenue_class", F.lit("C"))
    return classed.select(*revenues.columns, "revenue_class").union(without.select(*revenues.columns, "revenue_class"))


def assortment_review(
    variants: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    lines: DataFrame,
    as_of: dt.date = REVIEW_DATE,
    months: int = REVIEW_MONTHS,
) -> DataFrame:
    """One row per variant, sold or not: revenue and revenue class of the ``months`` before
    ``as_of``, the day of its last sale, and the stock on hand with its value at cost
    (0 for negative stock). Nothing from ``as_of`` on counts."""
    day = F.lit(as_of)
    sold = order_lines(orders, items, ["placed_at"], ["product_variant_id", "line_total"]).where(F.col("placed_at") < day)
    recent = F.when(F.col("placed_at") >= F.add_months(day, -months), F.col("line_total"))
    sales = sold.groupBy("product_variant_id").agg(
        F.sum(recent).alias("revenue"), F.to_date(F.max("placed_at")).alias("last_sold_on")
    )
    moved = movements(lines, ["product_variant_id", "quantity", "occurred_at"]).where(F.col("occurred_at") < day)
    stock = moved.groupBy("product_variant_id").agg(F.sum("quantity").alias("on_hand"))
    known = variants.select(F.col("id").alias("product_variant_id"), "cost_price")
    filled = known.join(sales, "product_variant_id", "left").join(stock, "product_variant_id", "left")
    filled = filled.withColumns(
        {
            "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)"),
            "on_hand": F.coalesce("on_hand", F.lit(0)).cast("decimal(22,3)"),
        }
    )
    value = F.round(F.greatest("on_hand", F.lit(0)) * F.col("cost_price"), 2).cast("decimal(24,2)")
    return revenue_classes(filled, "product_variant_id").select(
        "product_variant_id", "revenue", "revenue_class", "last_sold_on", "on_hand", value.alias("stock_value")
    )


def assortment_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return assortment_review(t.product_variants, t.store_orders, t.order_items, t.export_lines)
