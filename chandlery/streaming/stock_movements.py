"""Continuous ingestion of stock movement lines into a typed table.

Lines of the stock movements file arrive as rows of the export feed. Each
micro-batch splits and casts them with the file's fixed layout: well-formed
lines are appended to the typed table, malformed ones to a quarantine table
with their file name, line number and text. The header (a line whose fields
are the column names) and blank lines go to neither. Both tables are written
under the batch id and committed with a marker, so a restart repeats no row.
Readers see one row per id: the well-formed line with the smallest line
number, whichever batch brought it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.text import is_blank, split_csv_fields
from chandlery.plans.export_catalog import STOCK_MOVEMENT_COLUMNS, STOCK_MOVEMENT_LAYOUT, stock_movement_columns
from chandlery.sources.tables import table_path
from chandlery.streaming.sinks import append_batch, commit_batch, committed_batches, parquet_stream, stream_root

COLUMNS = list(STOCK_MOVEMENT_COLUMNS)
HEADER = ",".join(COLUMNS)


def start_stock_movements_ingest(
    spark: SparkSession,
    lines_source: str,
    root: str,
    file_name: str = "stock_movements.csv",
    max_files_per_trigger: int | None = None,
):
    """Start ingesting the lines of ``file_name`` from the export feed."""
    feed = parquet_stream(spark, lines_source, max_files_per_trigger).where(F.col("file_name") == file_name)
    fields = split_csv_fields(F.col("line"))
    data = feed.where(~is_blank(F.col("line"))).withColumn("fields", fields)
    data = data.where(F.array_join(F.col("fields"), ",") != HEADER)
    ok, typed = stock_movement_columns(F.col("fields"))
    checked = data.select("file_name", "line_no", "line", ok.alias("well_formed"), *typed)

    def sink(batch: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's good rows and quarantined lines, then commit."""
        batch = batch.persist()
        append_batch(batch.where(F.col("well_formed")).select("line_no", *COLUMNS), f"{root}/rows", batch_id)
        append_batch(batch.where(~F.col("well_formed")).select("file_name", "line_no", "line"), f"{root}/quarantine", batch_id)
        commit_batch(spark, root, batch_id)
        batch.unpersist()

    return (
        checked.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    batches = committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/{table}").where(F.col("batch").isin(batches)).drop("batch")


def read_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """The typed table, one row per id (smallest line number)."""
    schema = "line_no long, " + ", ".join(f"{n} {t}" for n, t in STOCK_MOVEMENT_LAYOUT)
    rows = _committed(spark, root, "rows", schema)
    first = Window.partitionBy("id").orderBy("line_no")
    return rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).select(*COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines: ``file_name, line_no, line``."""
    return _committed(spark, root, "quarantine", "file_name string, line_no long, line string")


def stock_movements_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "export_lines")
    root = stream_root(spark, "stock_movements_ingest", source)
    start_stock_movements_ingest(spark, source, root).awaitTermination()
    return read_stock_movements(spark, root)
