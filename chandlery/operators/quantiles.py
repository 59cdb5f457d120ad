"""Exact and approximate quantiles with interquartile-range fences.

``exact_quantiles`` gives the linear-interpolation quantile (position
p * (n - 1) in ascending order, from 0) by narrowing histograms. Each pass
splits the value ranges that hold a wanted rank into equal cells and counts the
rows of every cell, with its least and greatest value. A cell whose two values
are equal gives the rank's value; any other is split again in the next pass.
Counts combine map-side, so no task or driver holds more than the cells,
however many rows there are and however many of them are tied.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _values_at(df: DataFrame, column: str, ranks: set[int], low: float, high: float, cells: int) -> dict[int, float]:
    """The values at 0-based ``ranks`` of a column of finite numbers between ``low`` and ``high``."""
    x = F.col(column).cast("double")
    found: dict[int, float] = {}
    # Value ranges still to split: (least, greatest) -> the rows below and the ranks inside.
    ranges = {(low, high): (0, ranks)}
    while ranges:
        for (least, greatest), (_below, inside) in list(ranges.items()):
            if least == greatest:
                found.update(dict.fromkeys(inside, least))
                del ranges[least, greatest]
        if not ranges:
            break
        cell = F.lit(None).cast("struct<least:double,cell:int>")
        for least, greatest in ranges:
            place = F.floor((x - F.lit(least)) / F.lit(greatest - least) * cells).cast("int")
            cell = F.when(x.between(least, greatest), F.struct(F.lit(least).alias("least"), place.alias("cell"))).otherwise(cell)
        counts = (
            df.select(x.alias("x"), cell.alias("at"))
            .where("at is not null")
            .groupBy("at")
            .agg(F.count("x").alias("n"), F.min("x").alias("least"), F.max("x").alias("greatest"))
            .collect()
        )
        narrower = {}
        for (least, _greatest), (below, inside) in ranges.items():
            for r in sorted((r for r in counts if r["at"]["least"] == least), key=lambda r: r["least"]):
                here = {rank for rank in inside if below <= rank < below + r["n"]}
                if here:
                    narrower[r["least"], r["greatest"]] = (below, here)
                below += r["n"]
        ranges = narrower
    return found


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], cells: int = 4096) -> DataFrame:
    """One row with ``q0, q1, ...`` (doubles) for ``probs``, plus ``rows``, the
    column's values that are not null; without any, the quantiles are null."""
    x = F.col(column).cast("double")
    n, low, high = df.agg(F.count(x), F.min(x), F.max(x)).first()
    places = [p * (n - 1) for p in probs]
    ranks = {r for place in places for r in (math.floor(place), math.ceil(place))}
    values = _values_at(df, column, ranks, low, high, cells) if n else {}
    out = [F.lit(n).cast("bigint").alias("rows")]
    for i, place in enumerate(places):
        v0, v1 = values.get(math.floor(place)), values.get(math.ceil(place))
        q = v0 + (place - math.floor(place)) * (v1 - v0) if n else None
        out.append(F.lit(q).cast("double").alias(f"q{i}"))
    return df.sparkSession.range(1).select(*out)


def approx_quartiles(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """One row: ``rows``, ``q0`` and ``q1`` (first and third quartile) from a
    quantile sketch; each returned value's rank is within ``rows / accuracy``
    of the exact position."""
    x = F.col(column)
    return df.agg(
        F.count(x).alias("rows"),
        F.percentile_approx(x, [0.25, 0.75], accuracy).alias("qs"),
    ).select("rows", F.col("qs")[0].cast("double").alias("q0"), F.col("qs")[1].cast("double").alias("q1"))


def fence_values(quartiles: DataFrame) -> Column:
    """The quartiles, IQR and 1.5 IQR fences of a one-row quartile frame, as
    one struct read by a single scalar subquery (so the quartiles are computed
    once however many times the fields are used)."""
    q1, q3 = F.col("q0"), F.col("q1")
    iqr = q3 - q1
    return quartiles.select(
        F.struct(
            q1.alias("q1"),
            q3.alias("q3"),
            iqr.alias("iqr"),
            (q1 - F.lit(1.5) * iqr).alias("lower_fence"),
            (q3 + F.lit(1.5) * iqr).alias("upper_fence"),
        )
    ).scalar()


def outside(value: Column, fences: Column) -> Column:
    """Strictly below the lower fence or strictly above the upper fence."""
    return (value < fences["lower_fence"]) | (value > fences["upper_fence"])


def iqr_fences(df: DataFrame, column: str, quartiles: DataFrame) -> DataFrame:
    """Fences at 1.5 IQR from a one-row quartile frame, and the rows strictly
    outside them, counted in a single pass over ``df``."""
    f = fence_values(quartiles)
    x = F.col(column).cast("double")
    counted = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(outside(x, f)).alias("outliers"))
    return counted.select(
        "rows",
        f["q1"].alias("q1"),
        f["q3"].alias("q3"),
        f["iqr"].alias("iqr"),
        f["lower_fence"].alias("lower_fence"),
        f["upper_fence"].alias("upper_fence"),
        "outliers",
        F.try_divide(F.col("outliers").cast("double"), F.col("rows")).alias("share"),
    )
