"""The order/line model every sales analysis starts from.

The orders export holds exact repeats and later versions of the same order
id; order lines hold exact repeats. Analyses count each order once, in its
latest version, and each line once. These operators do that reduction with
one shuffle per table and keep only the columns a caller asks for, so the
Parquet scan reads nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _unique(cols: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(cols))


def latest_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per order id: the version with the greatest ``updated_at``.

    Rows equal in id and ``updated_at`` are copies, so any of them may win a
    tie. ``row_number() = 1`` lets Spark apply a partial group limit before the
    shuffle on id, which already drops repeats map-side.
    """
    cols = _unique(["id", *(columns or orders.columns)])
    ranked = orders.select(*_unique([*cols, "updated_at"])).withColumn(
        "_version", F.row_number().over(Window.partitionBy("id").orderBy(F.col("updated_at").desc()))
    )
    return ranked.where(F.col("_version") == 1).select(*cols)


def distinct_lines(items: DataFrame, columns: Sequence[str] | None = None, by: str = "order_id") -> DataFrame:
    """One row per order line id.

    Lines equal in id are copies, so grouping on (order_id, id) is the same
    reduction (``by="id"`` groups on the line id alone, for joins by line id
    such as returns). The grouping is combined map-side before its exchange:
    however many copies one line has, each task ships it once, so a line
    repeated across a large share of the table cannot overload one task.
    """
    cols = _unique(["id", "order_id", *(columns or items.columns)])
    keys = ["id"] if by == "id" else [by, "id"]
    return items.select(*cols).dropDuplicates(keys)


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    order_columns: Sequence[str] = ("customer_id",),
    line_columns: Sequence[str] = ("product_variant_id", "quantity", "line_total"),
) -> DataFrame:
    """Distinct lines joined to the latest version of their order.

    Lines whose order does not exist are dropped (inner join). The output has
    the line's ``id`` renamed to ``order_item_id`` plus the requested columns.
    """
    o = latest_orders(orders, ["id", *order_columns]).withColumnRenamed("id", "order_id")
    lines = distinct_lines(items, list(line_columns)).withColumnRenamed("id", "order_item_id")
    return lines.join(o, "order_id", "inner")


def with_variant_product(lines: DataFrame, variants: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Attach the variant's ``product_id`` (and ``extra`` variant columns); lines
    whose variant is missing drop out. The variant table is a catalog of fixed
    size, so Spark broadcasts it once its measured size is under the threshold."""
    v = variants.select(F.col("id").alias("product_variant_id"), "product_id", *extra)
    return lines.join(v, "product_variant_id", "inner")


def with_product(lines: DataFrame, products: DataFrame, columns: Sequence[str] = ("category_id",)) -> DataFrame:
    """Attach product columns through ``product_id``; unmatched lines drop out."""
    p = products.select(F.col("id").alias("product_id"), *columns)
    return lines.join(p, "product_id", "inner")


def with_category(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach ``category_name`` through ``category_id``; unmatched lines drop out."""
    c = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return lines.join(c, "category_id", "inner")

