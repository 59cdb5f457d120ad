"""Upsert of the orders export into the published orders table.

The published table holds one current row per order id. A new export is
merged by id: the row with the later ``updated_at`` wins, so re-applying the
same export, or an older one, changes nothing, and a newer version of an id
replaces the older. Each merge writes a new version and publishes it with one
marker file, so readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators.orders import latest_orders
from chandlery.session import job_folder
from chandlery.sources.publish import (
    current_version,
    discard,
    new_version,
    publish,
    read_published,
    version_path,
)
from chandlery.sources.tables import Tables

TABLE = "store_orders"


def orders_latest_version(export: DataFrame, target: str) -> DataFrame:
    """Merge ``export`` into the published orders under ``target`` and return
    the newly published table (one row per id, all columns unchanged)."""
    spark = export.sparkSession
    merged = export
    previous = current_version(spark, target)
    if previous is not None:
        merged = read_published(spark, target, TABLE).select(*export.columns).unionByName(export)
    latest = latest_orders(merged, export.columns)
    version = new_version(after=previous)
    try:
        latest.write.mode("errorifexists").parquet(version_path(target, version, TABLE))
        publish(spark, target, version)
    except Exception:
        discard(spark, target, version)
        raise
    return spark.read.parquet(version_path(target, version, TABLE))


def orders_latest_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the orders of ``data_dir`` into the published orders table under
    the session's output folder."""
    target = job_folder(spark, "published_orders", data_dir)
    return orders_latest_version(Tables(spark, data_dir).store_orders, target)


ORDERS_LATEST_VERSION_SQL = """
SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""
