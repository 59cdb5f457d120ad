"""Idempotent micro-batch sinks for the streaming jobs.

Every micro-batch writes under its own batch id and then commits a marker.
Spark re-runs a batch whose commit it did not record, and the rewrite lands
on the same path, so a restart neither loses nor double counts a batch.

``merge_small_table`` keeps a running aggregate whose size is bounded by the
domain (days x channels, products x months), not by the feed: each batch
reads the previous committed version, adds its deltas and writes the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.session import job_folder
from chandlery.sources.publish import filesystem

COMMITS = "_committed"


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one streaming job over one source (sink tables and checkpoint)."""
    return job_folder(spark, f"streams/{job}", source)


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the micro-batches whose output is committed, oldest first."""
    p, fs = filesystem(spark, f"{root}/{COMMITS}")
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p))


def commit_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Mark a micro-batch's output as complete (idempotent)."""
    p, fs = filesystem(spark, f"{root}/{COMMITS}/{batch_id:020d}")
    if not fs.exists(p):
        fs.create(p, True).close()


def merge_small_table(
    deltas: DataFrame, root: str, batch_id: int, keys: Sequence[str], sums: Sequence[str], keep: str
) -> None:
    """Add a batch's deltas to the latest committed version and commit the sum
    as version ``batch_id``; rows whose ``keep`` column sums to 0 are dropped."""
    spark = deltas.sparkSession
    earlier = [b for b in committed_batches(spark, root) if b < batch_id]
    merged = deltas.select(*keys, *sums)
    if earlier:
        merged = spark.read.parquet(f"{root}/v={earlier[-1]}").select(*keys, *sums).unionByName(merged)
    merged = merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where(F.col(keep) != 0)
    merged.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    commit_batch(spark, root, batch_id)


def read_small_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Latest committed version of a merged table (empty before any batch)."""
    batches = committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/v={batches[-1]}")


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows under its id (a retry overwrites the same path)."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder, a glob, or one file
    (read as its folder filtered to that name, since a file source lists
    folders)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?[{"):
        return reader.parquet(path)
    p, fs = filesystem(spark, path)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
