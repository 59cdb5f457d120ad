"""Contiguous shards of near-equal byte size.

Rows are ordered by id over range partitions. Each partition reports its total
bytes and rows; prefix sums over these totals give every row its global byte
position, and cuts at equal targets give contiguous, balanced shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.llm.workspace import stored
from chandlery.sources.tables import read_table


def byte_balanced_shards(
    rows: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", row_overhead: int = 8
) -> DataFrame:
    """Assign every row to one of ``shards`` contiguous ranges of about equal bytes.

    A row's size is the UTF-8 length of its text plus ``row_overhead``; a null
    text has no bytes. Rows with a null id come first, rows with equal ids stand
    side by side, in any order. A row belongs to the shard in which its middle
    byte falls, so shards differ by at most one row's size. An empty table
    gives no rows. Other columns are ignored.

    Returns ``id_column``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (the
    row's place in its shard, gapless from 0).
    """
    spark = rows.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = rows.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(row_overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        # Splits rows with equal ids over partitions.
        F.monotonically_increasing_id().alias("arrival"),
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = Window.partitionBy("part").orderBy("id", "arrival").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(
        sized.repartitionByRange(partitions, "id", "arrival")
        .withColumn("part", F.spark_partition_id())
        .select(
            "id",
            "size",
            "text_crc32",
            "part",
            F.coalesce(F.sum("size").over(before), F.lit(0)).alias("bytes_before"),
            F.count("size").over(before).alias("rows_before"),
        ),
        "shard-rows",
    )
    # One row per range partition from here on.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        placed.groupBy("part")
        .agg(F.sum("size").alias("part_bytes"), F.count("size").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("part_start"),
            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("part_first"),
            F.sum("part_bytes").over(everything).alias("total"),
        )
    )
    sharded = placed.join(F.broadcast(offsets), "part").select(
        "id",
        "size",
        "text_crc32",
        (F.col("part_first") + F.col("rows_before")).alias("place"),
        F.expr(f"cast((2 * (part_start + bytes_before) + size) * {int(shards)} div (2 * total) as int)").alias("shard"),
    )
    firsts = sharded.groupBy("shard").agg(F.min("place").alias("first_place"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        "shard",
        (F.col("place") - F.col("first_place")).alias("slot"),
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes. ``law`` names the rule
    the shards keep; ``grown_shard`` stays null, as byte cuts move when a shard
    is added."""
    return byte_balanced_shards(read_table(spark, data_dir, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
