"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.session import checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own under ``spark.checkpoint.dir``; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Compute ``df`` once, as a Parquet table all executors can reach, and
    return a reader of it: a lost executor then repeats no earlier step. Filters
    on the column ``by`` then skip whole files."""
    path = new_folder(df.sparkSession, label)
    df.write.partitionBy(*[by] if by else []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_to_tasks(spark: SparkSession, value) -> Callable:
    """Broadcast an object of bounded size; each call in a task unpacks a copy.

    The object's class is sent along, which a plain broadcast would not do.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)


def small_side(table: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Mark a stored table of numbers for a broadcast join if it has at most
    ``most_rows`` rows (tens of megabytes); a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= most_rows else table
