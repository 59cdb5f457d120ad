"""Monthly demand forecast that knows the season.

The moving average lags behind the summer peak. Here a month's forecast is the
name's mean over the year before, which holds every season once, times the
season of the month: what all names together sold in that month of the year,
against their own yearly means. Each test month learns its season from earlier months only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.dates import month_from_label, month_label
from chandlery.plans.forecast import END_MONTH, TEST_MONTHS, demand_forecast_from_series, monthly_units
from chandlery.session import job_folder, materialize
from chandlery.sources.tables import Tables


def _forecast_month(levels: DataFrame, month: str) -> DataFrame:
    """``product_name, month, forecast`` of one month, from earlier months only."""
    start = month_from_label(F.lit(month))
    same_season = (F.col("month_date") < start) & (F.month("month_date") == F.month(start))
    season = levels.where(same_season).agg(F.coalesce(F.try_divide(F.sum("units"), F.sum("level")), F.lit(1.0)))
    return levels.where(F.col("month_date") == start).select(
        "product_name", F.lit(month).alias("month"), (F.col("level") * season.scalar()).alias("forecast")
    )


def seasonal_demand_forecast(series: DataFrame, test_months: Sequence[str] = TEST_MONTHS) -> tuple[DataFrame, DataFrame]:
    """Forecast the test months of every name of ``series`` (stored monthly units).

    Returns the forecasts (``product_name, month, forecast, actual``; null where a name
    has no earlier month) and one row with their root mean squared error, ``rmse``,
    beside that of the moving average, ``moving_average_rmse``.
    """
    year_before = Window.partitionBy("product_name").orderBy("month_date").rowsBetween(-12, -1)
    # A name's first month has no level.
    levels = materialize(series.withColumn("level", F.avg("units").over(year_before)).where("level is not null"))
    found = None
    for month in test_months:
        one = _forecast_month(levels, month)
        found = one if found is None else found.union(one)
    moving = demand_forecast_from_series(series, test_months).withColumnRenamed("forecast", "moving_average")
    both = moving.join(found, ["product_name", "month"], "left")
    errors = both.agg(
        *[
            F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), F.lit(2)))).alias(name)
            for c, name in (("forecast", "rmse"), ("moving_average", "moving_average_rmse"))
        ]
    )
    return both.select("product_name", "month", "forecast", "actual"), errors


def seasonal_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts of all names; the errors are kept as a table of their own."""
    t = Tables(spark, data_dir)
    series = materialize(monthly_units(t.store_orders, t.order_items, t.product_variants, t.products, END_MONTH))
    forecasts, errors = seasonal_demand_forecast(series)
    errors.write.mode("append").parquet(f"{job_folder(spark, 'seasonal_demand_forecast', data_dir)}/errors")
    return forecasts
