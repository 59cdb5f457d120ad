"""Gap-free calendars and gap filling.

A calendar is generated from two bounds with ``sequence`` + ``explode``: its
size depends on the date range, never on the number of orders, so it stays
a few thousand rows at any data volume and joins the daily totals cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.dates import iso_weekday


def day_calendar(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive for a one-row frame
    of two dates; empty when either bound is null or ``start`` is after
    ``end`` (``sequence`` would otherwise count down)."""
    days = F.when(F.col(start) <= F.col(end), F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY")))
    return bounds.select(F.explode(days).alias("date")).select("date", iso_weekday("date").alias("iso_weekday"))


def order_day_bounds(orders: DataFrame, ts: str = "placed_at") -> DataFrame:
    """Dates of the first and last order time: a single partial aggregation."""
    return orders.agg(F.to_date(F.min(ts)).alias("start"), F.to_date(F.max(ts)).alias("end"))


def month_sequence(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from ``start`` to ``end`` inclusive, or
    null when ``start`` is after ``end``."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
