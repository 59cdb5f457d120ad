"""Monthly units per product, maintained from the order-line feed.

Lines are deduplicated by id across micro-batches in Spark's state store
(a repeated line counts once, whenever it arrives). Each new line meets two
reference tables: the latest version of its order, for the sale month, and
its variant, for the product. The order months are computed once when the
stream starts and written as a table bucketed by order id, so each
micro-batch shuffles only its own lines to meet them, never the order table,
and a lost executor re-reads the table instead of recomputing it. Lines for past
months update those months: every batch adds its per-(product, month) units
to a table bounded by products x months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.dates import month_label
from chandlery.operators.orders import latest_orders
from chandlery.sources.tables import Tables, table_path
from chandlery.streaming.sinks import merge_small_table, parquet_stream, read_small_table, stream_root

MONTHLY_SCHEMA = "product_id long, month string, units long, lines long"


def bucketed_by_order(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table bucketed on ``order_id`` (one bucket per shuffle
    partition) at ``path`` and read it back; joins on ``order_id`` then find
    it already partitioned."""
    import hashlib

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "order_months_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
    df.write.mode("overwrite").bucketBy(buckets, "order_id").sortBy("order_id").option("path", path).saveAsTable(name)
    return spark.table(name)


def start_order_items_monthly_units(
    spark: SparkSession,
    items_source: str,
    orders: DataFrame,
    variants: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over the order-line files at ``items_source``."""
    months = bucketed_by_order(
        spark,
        latest_orders(orders, ["placed_at"]).select(F.col("id").alias("order_id"), month_label("placed_at").alias("month")),
        f"{root}/order_months",
    )
    products = variants.select(F.col("id").alias("product_variant_id"), "product_id")
    lines = (
        parquet_stream(spark, items_source, max_files_per_trigger)
        .select("id", "order_id", "product_variant_id", "quantity")
        .dropDuplicates(["id"])
    )
    matched = lines.join(months, "order_id", "inner").join(products, "product_variant_id", "inner")

    def merge(batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's units to the monthly table."""
        deltas = batch.groupBy("product_id", "month").agg(
            F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines")
        )
        merge_small_table(deltas, f"{root}/monthly", batch_id, ["product_id", "month"], ["units", "lines"], "lines")

    return (
        matched.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_order_items_monthly_units(spark: SparkSession, root: str) -> DataFrame:
    """The maintained table: ``product_id, month, units``."""
    return read_small_table(spark, f"{root}/monthly", MONTHLY_SCHEMA).select(
        "product_id", "month", F.col("units").cast("bigint").alias("units")
    )


def order_items_stream_monthly_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    source = table_path(data_dir, "order_items")
    root = stream_root(spark, "order_items_monthly_units", source)
    start_order_items_monthly_units(spark, source, t.store_orders, t.product_variants, root).awaitTermination()
    return read_order_items_monthly_units(spark, root)


ORDER_ITEMS_STREAM_MONTHLY_UNITS_SQL = """
WITH o AS (SELECT * FROM store_orders
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
l AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT v.product_id, strftime(o.placed_at, '%Y-%m') AS month, CAST(sum(l.quantity) AS BIGINT) AS units
FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
GROUP BY 1, 2
"""
