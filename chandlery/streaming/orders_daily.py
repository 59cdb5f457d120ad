"""Daily order count and revenue per channel, maintained from the orders feed.

The feed may bring exact repeats, late rows for any past day and newer
versions of an order (for instance a later cancellation with another total).
Each micro-batch stores the orders whose newest version it changed, beside the
version they had before. The daily table then loses the old version's
(day, channel, 1, total) and gains the new one's; repeats and older versions
change nothing. The daily table is bounded by days x channels. Only the orders
of a micro-batch are looked up among the stored versions.
Money is carried as whole cents, so sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.sources.tables import table_path
from chandlery.streaming.sinks import (
    append_batch,
    committed_batches,
    merge_small_table,
    parquet_stream,
    read_small_table,
    stream_root,
)

DELTA_SCHEMA = "day int, channel string, orders long, cents long"
EPOCH = "1970-01-01 00:00:00"


def _keyed_versions(orders: DataFrame) -> DataFrame:
    """Order rows reduced to primitive columns: id, version time, day, channel, cents."""
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    return orders.select(
        "id",
        F.timestamp_diff("MICROSECOND", epoch, F.col("updated_at")).alias("upd"),
        F.datediff(F.to_date("placed_at"), F.to_date(epoch)).cast("int").alias("day"),
        "channel",
        (F.col("total") * 100).cast("long").alias("cents"),
    )


def _changed_orders(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Orders whose newest version is in ``batch``: ``id``, that version as ``new``
    and the newest one of ``stored`` as ``old``, null for an order not seen before."""
    version = F.struct("upd", "day", "channel", "cents")
    newest = batch.groupBy("id").agg(F.max(version).alias("new"))
    unseen = F.lit(None).cast(newest.schema["new"].dataType)
    if stored is None:
        return newest.withColumn("old", unseen)
    again = stored.join(newest.select(F.col("id").alias("own")), F.col("id").eqNullSafe(F.col("own")), "left_semi")
    seen = again.select("id", unseen.alias("new"), F.col("new").alias("old"))
    both = newest.withColumn("old", unseen).unionByName(seen).groupBy("id").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    return both.where(F.col("old").isNull() | (F.col("new.upd") > F.col("old.upd")))


def _daily_deltas(changed: DataFrame) -> DataFrame:
    """What changed orders add to the daily table and take from it."""
    added = changed.select("new.day", "new.channel", F.lit(1).alias("orders"), "new.cents")
    taken = changed.where(F.col("old").isNotNull()).select(
        "old.day", "old.channel", F.lit(-1).alias("orders"), (-F.col("old.cents")).alias("cents")
    )
    return added.unionByName(taken)


def start_orders_daily_revenue(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
):
    """Start the stream over the Parquet files at ``source``; returns the query.

    Runs until the files present are processed (``availableNow``); restarting
    with the same ``root`` resumes from its checkpoint.
    """
    versions = _keyed_versions(parquet_stream(spark, source, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's changed orders and correct the daily table."""
        session = batch.sparkSession
        earlier = [f"{root}/versions/batch={b}" for b in committed_batches(session, f"{root}/daily") if b < batch_id]
        stored = session.read.parquet(*earlier) if earlier else None
        append_batch(_changed_orders(batch, stored), f"{root}/versions", batch_id)
        deltas = _daily_deltas(session.read.parquet(f"{root}/versions/batch={batch_id}"))
        merge_small_table(deltas, f"{root}/daily", batch_id, ["day", "channel"], ["orders", "cents"], "orders")

    return (
        versions.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_orders_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The maintained table: ``date, channel, orders, revenue``."""
    daily = read_small_table(spark, f"{root}/daily", DELTA_SCHEMA)
    return daily.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("date"),
        "channel",
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("cents").cast("decimal(22,0)") / 100).cast("decimal(22,2)").alias("revenue"),
    )


def orders_stream_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "store_orders")
    root = stream_root(spark, "orders_daily_revenue", source)
    start_orders_daily_revenue(spark, source, root).awaitTermination()
    return read_orders_daily_revenue(spark, root)


ORDERS_STREAM_DAILY_REVENUE_SQL = """
WITH o AS (SELECT * FROM store_orders
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT CAST(placed_at AS DATE) AS date, channel, count(DISTINCT id) AS orders,
       CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM o GROUP BY 1, 2
"""
