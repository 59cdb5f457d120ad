"""The wide table of all sales lines, kept by month and refreshed month by month.

Each published version of the mart is a list of months with the folder that
holds each one. A refresh works out every month's row count and checksum first
and writes only months in which something changed; the others keep their old
folders. Readers open the newest complete list, so a stopped refresh is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.dates import month_label
from chandlery.operators.orders import distinct_lines, latest_orders
from chandlery.plans.sql_common import DISTINCT_LINES, LATEST_ORDERS
from chandlery.session import job_folder
from chandlery.sources.publish import current_version, discard, new_version, publish, read_published, version_path
from chandlery.sources.tables import Tables

SCHEMA = (
    "order_item_id long, order_id long, month string, placed_at timestamp_ntz, channel string, status string, "
    "customer_id long, product_variant_id long, product_id long, category_id long, quantity int, "
    "line_total decimal(12,2), profit decimal(24,2), returned_quantity decimal(22,3), returned_value decimal(22,2)"
)
# The folder of lines whose order does not exist.
NO_MONTH = "none"


def sales_lines(
    orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame, return_items: DataFrame
) -> DataFrame:
    """One row per order line with its order, product, profit at current cost and
    returns. Lines whose order, variant or product is missing stay, with nulls."""
    lines = distinct_lines(items, ["product_variant_id", "quantity", "unit_price", "line_total"])
    o = latest_orders(orders, ["placed_at", "channel", "status", "customer_id"]).withColumnRenamed("id", "order_id")
    v = variants.select(F.col("id").alias("product_variant_id"), "product_id", "cost_price")
    p = products.select(F.col("id").alias("product_id"), "category_id")
    returned = return_items.groupBy(F.col("order_item_id").alias("id")).agg(
        F.sum("quantity").alias("returned_quantity"),
        F.round(F.sum(F.col("quantity") * F.col("unit_refund_amount")), 2).alias("returned_value"),
    )
    wide = lines.join(o, "order_id", "left").join(returned, "id", "left")
    wide = wide.join(v, "product_variant_id", "left").join(p, "product_id", "left")
    values = {
        "order_item_id": F.col("id"),
        "month": month_label("placed_at"),
        "profit": (F.col("unit_price") - F.col("cost_price")) * F.col("quantity"),
        "returned_quantity": F.coalesce("returned_quantity", F.lit(0)),
        "returned_value": F.coalesce("returned_value", F.lit(0)),
    }
    columns = [c.split() for c in SCHEMA.split(", ")]
    return wide.select(*[values.get(name, F.col(name)).cast(kind).alias(name) for name, kind in columns])


def _checksums(lines: DataFrame) -> dict[str, tuple]:
    """Rows and checksum of each month; there are no more rows than months in the calendar."""
    sums = lines.groupBy(F.coalesce("month", F.lit(NO_MONTH)).alias("m")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)")).alias("checksum")
    )
    return {r["m"]: (r["rows"], r["checksum"]) for r in sums.collect()}


def refresh_mart(lines: DataFrame, target: str) -> list[str]:
    """Bring the mart under ``target`` up to date with ``lines`` (of ``sales_lines``)
    and return the months that were written, none if nothing changed."""
    spark = lines.sparkSession
    previous = current_version(spark, target)
    stored = {r["month"]: r for r in read_published(spark, target, "months").collect()} if previous else {}
    sums = _checksums(lines)
    changed = sorted(m for m, s in sums.items() if m not in stored or (stored[m]["rows"], stored[m]["checksum"]) != s)
    if previous and not changed and set(stored) == set(sums):
        return []
    version = new_version(after=previous)
    try:
        stored_month = F.coalesce("month", F.lit(NO_MONTH))
        part = lines.where(stored_month.isin(changed)).withColumn("stored_month", stored_month)
        # Rebalancing splits large months over several files and joins the pieces of small ones.
        part = part.hint("rebalance", "stored_month")
        part.write.partitionBy("stored_month").parquet(version_path(target, version, "lines"))
        months = [
            (m, *s, f"{version_path(target, version, 'lines')}/stored_month={m}" if m in changed else stored[m]["folder"])
            for m, s in sums.items()
        ]
        schema = "month string, rows long, checksum decimal(38,0), folder string"
        spark.createDataFrame(months, schema).coalesce(1).write.parquet(version_path(target, version, "months"))
        publish(spark, target, version)
    except Exception:
        discard(spark, target, version)
        raise
    return changed


def read_mart(spark: SparkSession, target: str, months: list[str] | None = None) -> DataFrame:
    """The newest published mart, or only some ``months`` of it; other months' files are not opened."""
    listed = read_published(spark, target, "months").collect()
    folders = [r["folder"] for r in listed if months is None or r["month"] in months]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def sales_line_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart of ``data_dir`` under the session's output folder and read it."""
    t = Tables(spark, data_dir)
    target = job_folder(spark, "sales_line_mart", data_dir)
    refresh_mart(sales_lines(t.store_orders, t.order_items, t.product_variants, t.products, t.return_items), target)
    return read_mart(spark, target)


SALES_LINE_MART_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
r AS (
    SELECT order_item_id, sum(quantity) AS quantity, round(sum(quantity * unit_refund_amount), 2) AS value
    FROM return_items GROUP BY order_item_id
)
SELECT l.id AS order_item_id, l.order_id, strftime(o.placed_at, '%Y-%m') AS month, o.placed_at, o.channel, o.status,
    o.customer_id, l.product_variant_id, v.product_id, p.category_id, l.quantity, l.line_total,
    (l.unit_price - v.cost_price) * l.quantity AS profit,
    coalesce(r.quantity, 0) AS returned_quantity, coalesce(r.value, 0) AS returned_value
FROM l LEFT JOIN o ON o.id = l.order_id
LEFT JOIN product_variants v ON v.id = l.product_variant_id
LEFT JOIN products p ON p.id = v.product_id
LEFT JOIN r ON r.order_item_id = l.id
"""
