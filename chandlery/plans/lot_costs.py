"""What sold units really cost: each is traced to the goods receipt it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.operators.orders import order_lines
from chandlery.plans.purchasing import purchasing_table
from chandlery.session import materialize
from chandlery.sources.tables import Tables

# Units of a variant whose sales and lots are matched together.
BLOCK_UNITS = 1000


def received_lots(files: DataFrame) -> DataFrame:
    """Received quantities with their variant, time and price: ``lot_id,
    product_variant_id, at, quantity, unit_cost, currency``. Lots without a known
    variant or time are left out."""
    lots = purchasing_table(
        files, "goods_receipt_items", id="long", goods_receipt_id="long", purchase_order_item_id="long",
        quantity_received="decimal(12,3)",
    )
    receipts = purchasing_table(files, "goods_receipts", id="long", received_at="timestamp_ntz")
    items = purchasing_table(
        files, "purchase_order_items", id="long", purchase_order_id="long", product_variant_id="long", unit_cost="decimal(12,2)"
    )
    orders = purchasing_table(files, "purchase_orders", id="long", currency="string")
    return (
        lots.where("quantity_received > 0")
        .withColumnRenamed("id", "lot_id")
        .join(receipts.withColumnRenamed("id", "goods_receipt_id"), "goods_receipt_id")
        .join(items.withColumnRenamed("id", "purchase_order_item_id"), "purchase_order_item_id")
        .join(orders.withColumnRenamed("id", "purchase_order_id"), "purchase_order_id", "left")
        .where("received_at is not null and product_variant_id is not null")
        .select(
            "lot_id",
            "product_variant_id",
            F.col("received_at").alias("at"),
            F.col("quantity_received").alias("quantity"),
            "unit_cost",
            "currency",
        )
    )


def _placed_on_axis(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """Give every lot and sale its range ``start`` to ``end`` on its variant's axis of units.

    Lots lie end to end in the order of receipt, and sales take units from the
    front. By any moment, the units that sales could not get are the largest excess of
    demand over supply so far, so running sums and a running minimum place every
    sale. They are taken within a month and carried from month to month: a
    variant that sells most of all does not meet in one task.
    """
    none = F.lit(0).cast("decimal(22,3)")
    quantity = F.col("quantity").cast("decimal(22,3)")
    events = lots.select("product_variant_id", "at", F.lit(0).alias("kind"), F.col("lot_id").alias("id"), quantity.alias("came"), none.alias("went"))
    events = events.union(
        sales.select("product_variant_id", "at", F.lit(1), F.col("order_item_id"), none, quantity)
    ).withColumn("month", F.date_trunc("month", "at"))
    in_month = Window.partitionBy("product_variant_id", "month").orderBy("at", "kind", "id")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_month.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumns({"supply": F.sum("came").over(so_far), "demand": F.sum("went").over(so_far)})
    events = events.withColumn("spare", F.col("supply") - F.col("demand"))
    events = materialize(events.withColumns({"least": F.min("spare").over(so_far), "least_before": F.min("spare").over(before)}))

    earlier = Window.partitionBy("product_variant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy("product_variant_id", "month").agg(F.sum("came").alias("m_in"), F.sum("went").alias("m_out"), F.min("least").alias("m_least"))
    months = months.withColumns({f"old_{c}": F.coalesce(F.sum(f"m_{c}").over(earlier), none) for c in ("in", "out")})
    months = months.withColumn("low", F.col("old_in") - F.col("old_out") + F.col("m_least"))
    months = months.withColumn("old_low", F.least(F.coalesce(F.min("low").over(earlier), none), none))

    def missed(least: str) -> Column:
        """Units that sales did not get, up to the moment that ``least`` covers."""
        return -F.least("old_low", F.col("old_in") - F.col("old_out") + F.col(least))

    demand, is_lot = F.col("old_out") + F.col("demand"), F.col("kind") == 0
    supply = F.col("old_in") + F.col("supply")
    return events.join(months.select("product_variant_id", "month", "old_in", "old_out", "old_low"), ["product_variant_id", "month"]).select(
        "product_variant_id",
        "kind",
        "id",
        "went",
        F.when(is_lot, supply - F.col("came")).otherwise(demand - F.col("went") - missed("least_before")).cast("decimal(28,3)").alias("start"),
        F.when(is_lot, supply).otherwise(demand - missed("least")).cast("decimal(28,3)").alias("end"),
    )


def sales_lot_costs(files: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """The goods receipt that every sold unit came from, first in first out per variant.

    Sales are served by ``placed_at``, then line id, from lots received by then, the
    earliest first. Returns a row per line and lot: ``order_item_id, lot_id, units,
    unit_cost, currency``. Units that no lot could cover at the time of sale have a row
    without lot, cost and currency; later lots never fill them.
    """
    lots = materialize(received_lots(files))
    sales = order_lines(orders, items, ["placed_at"], ["product_variant_id", "quantity"]).where("quantity > 0")
    placed = materialize(_placed_on_axis(lots, sales.withColumnRenamed("placed_at", "at")))

    def block(position: Column) -> Column:
        return F.floor(position / BLOCK_UNITS).cast("long")

    blocks = F.explode(F.sequence(block(F.col("start")), block(F.col("end")))).alias("block")
    cut = placed.where("end > start").select("*", blocks)
    taken = cut.where("kind = 1").select("product_variant_id", "block", F.col("id").alias("order_item_id"), "start", "end")
    given = cut.where("kind = 0").select(
        "product_variant_id", "block", F.col("id").alias("lot_id"), F.col("start").alias("lot_start"), F.col("end").alias("lot_end")
    )
    first, last = F.greatest("start", "lot_start"), F.least("end", "lot_end")
    covered = (
        taken.join(given, ["product_variant_id", "block"])
        .where((last > first) & (F.col("block") == block(first)))  # ranges may share several blocks
        .select("order_item_id", "lot_id", (last - first).cast("decimal(22,3)").alias("units"))
        .join(lots.select("lot_id", "unit_cost", "currency"), "lot_id")
    )
    missing = (F.col("went") - (F.col("end") - F.col("start"))).cast("decimal(22,3)")
    uncovered = placed.where("kind = 1").select(F.col("id").alias("order_item_id"), missing.alias("units")).where("units > 0")
    columns = ["order_item_id", "lot_id", "units", "unit_cost", "currency"]
    return covered.select(*columns).unionByName(uncovered, allowMissingColumns=True)


def sales_lot_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales_lot_costs(t.purchasing_files, t.store_orders, t.order_items)
