"""All-or-nothing publication of a set of tables, and other sinks.

Parquet has no multi-table transaction, so a load writes every table of a run
under a new version folder and validates it there. Publishing is one step:
creating the run's marker file under ``_published``. Readers open the newest
marked version, so a failed or interrupted run is never seen, and the
previous version stays readable until a new marker lands.

Layout under the target folder::

    v-<version>/<table>/part-*.parquet
    _published/<version>
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_published"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``, as configured for the session."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(after: str | None = None) -> str:
    """Unique version name that sorts after ``after`` (the newest existing
    version): a zero-padded nanosecond clock, bumped past ``after`` if the
    clock has not moved on, plus a random suffix."""
    stamp = time.time_ns()
    if after:
        stamp = max(stamp, int(after.split("-")[0]) + 1)
    return f"{stamp:020d}-{uuid.uuid4().hex[:8]}"


def published_versions(spark: SparkSession, target: str) -> list[str]:
    """Versions with a marker, oldest first."""
    p, fs = filesystem(spark, f"{target.rstrip('/')}/{MARKERS}")
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(names, key=lambda n: (int(n.split("-")[0]), n))


def current_version(spark: SparkSession, target: str) -> str | None:
    """The newest published version, or None before the first publication."""
    versions = published_versions(spark, target)
    return versions[-1] if versions else None


def version_path(target: str, version: str, table: str | None = None) -> str:
    """Folder of one version, or of one table inside it."""
    base = f"{target.rstrip('/')}/v-{version}"
    return f"{base}/{table}" if table else base


def read_published(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read ``table`` from the newest published version."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return spark.read.parquet(version_path(target, version, table))


def publish(spark: SparkSession, target: str, version: str) -> None:
    """Publish a fully written version by creating its marker (no overwrite)."""
    p, fs = filesystem(spark, f"{target.rstrip('/')}/{MARKERS}/{version}")
    fs.create(p, False).close()


def discard(spark: SparkSession, target: str, version: str) -> None:
    """Remove an unpublished version folder written by the current run."""
    if version in published_versions(spark, target):
        raise ValueError(f"version {version} is published")
    p, fs = filesystem(spark, version_path(target, version))
    if fs.exists(p):
        fs.delete(p, True)


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """CSV with a header and every field quoted, overwriting ``path``."""
    df.write.mode("overwrite").option("header", True).option("quoteAll", True).csv(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """One JSON document per row, nulls kept, text left unescaped UTF-8."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def deliver_jdbc(
    tables: dict[str, DataFrame], url: str, column_types: dict[str, str] | None = None, properties: dict | None = None
) -> None:
    """Write tables into a relational database through JDBC, creating each
    table with the given column types (``{table: "col TYPE, ..."}``). Each
    table is written in parallel by the executors; the set is not atomic
    across tables."""
    for name, df in tables.items():
        writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", name)
        if column_types and name in column_types:
            writer = writer.option("createTableColumnTypes", column_types[name])
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.save()
