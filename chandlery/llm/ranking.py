"""The first rows of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_k(rows: DataFrame, k: int, by: list[str], *order: Column) -> DataFrame:
    """Number the rows of each key in ``order`` from 1, as ``rank``, and keep the
    first ``k``. Tasks drop later ones before the shuffle."""
    ranked = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
