"""Readers for the ERP tables stored as Parquet, one file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The typed tables of the ERP export, in load order (parents first).
ERP_TABLES = (
    "categories",
    "products",
    "product_variants",
    "customers",
    "store_orders",
    "order_items",
    "payments",
    "return_requests",
    "return_items",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of one table's Parquet data inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Parquet keeps the scan columnar, so later projections and
    filters reach the reader (``ReadSchema`` / ``PushedFilters``)."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).store_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
