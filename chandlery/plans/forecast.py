"""Walk-forward moving-average demand forecast by product name.

Product names are not unique: every product id carrying a name counts
together. A name's monthly series runs from its first month with a sale to a
fixed end month, with zero in months without sales; sales after the end month
are left out. The forecast of a month is the mean of the *actual* units of
the up to ``window`` series months before it (months before the series start
are skipped, not zero), so earlier test months contribute their actuals,
never their forecasts. Everything is partitioned by product name, so one job
forecasts one name or the whole catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.dates import month_from_label, month_label, month_start
from chandlery.operators.calendar import month_sequence
from chandlery.operators.orders import order_lines, with_product, with_variant_product
from chandlery.plans.sql_common import DISTINCT_LINES, LATEST_ORDERS
from chandlery.session import job_folder, materialize
from chandlery.sources.tables import Tables

TEST_MONTHS = ("2026-01", "2026-02", "2026-03")
END_MONTH = "2026-03"
WINDOW = 3
HISTORY_START = "2025-01"


def require_product_name(products: DataFrame, product_name: str) -> None:
    """Fail when no product carries ``product_name`` (compared exactly)."""
    if products.where(F.col("name") == product_name).limit(1).count() == 0:
        raise ValueError(f"no product named {product_name!r}")


def _named_lines(orders, items, variants, products, product_name: str | None) -> DataFrame:
    """Lines with their order's sale time and the product's name; restricted
    to one name when given: only lines of the name's variants then reach the
    deduplication and the join with the orders."""
    p = products.select("id", "name")
    if product_name is not None:
        p = p.where(F.col("name") == product_name)
        named = variants.join(p.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        items = items.join(named.select(F.col("id").alias("product_variant_id")), "product_variant_id", "left_semi")
    lines = order_lines(orders, items, ["placed_at"], ["product_variant_id", "quantity"])
    return with_product(with_variant_product(lines, variants), p, ["name"])


def product_sales_lines(
    orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame, product_name: str
) -> DataFrame:
    """Dated sale lines of every variant of every product named ``product_name``."""
    require_product_name(products, product_name)
    lines = _named_lines(orders, items, variants, products, product_name)
    return lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        "product_variant_id",
        "placed_at",
        month_label("placed_at").alias("month"),
        F.col("quantity").cast("int").alias("quantity"),
    )


def monthly_units(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    end_month: str = END_MONTH,
    product_name: str | None = None,
) -> DataFrame:
    """Gap-filled monthly units per product name: ``(product_name, month_date, units)``.

    Units are summed per (name, month) first; only those totals meet the
    per-name month sequence, whose length is bounded by the calendar.
    """
    end = month_from_label(F.lit(end_month))
    lines = _named_lines(orders, items, variants, products, product_name)
    per_month = (
        lines.withColumn("month_date", month_start("placed_at"))
        .where(F.col("month_date") <= end)
        .groupBy(F.col("name").alias("product_name"), "month_date")
        .agg(F.sum("quantity").alias("units"))
    )
    spans = per_month.groupBy("product_name").agg(F.min("month_date").alias("first"))
    grid = spans.select("product_name", F.explode(month_sequence(F.col("first"), end)).alias("month_date"))
    return grid.join(per_month, ["product_name", "month_date"], "left").select(
        "product_name", "month_date", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")
    )


def with_trailing_mean(series: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``forecast``: the mean of the up to ``window`` previous series rows
    of the same name. The series has no gaps, so rows are months."""
    w = Window.partitionBy("product_name").orderBy("month_date").rowsBetween(-window, -1)
    return series.withColumn("forecast", F.avg(F.col("units").cast("double")).over(w))


def monthly_product_units(
    orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame, end_month: str = END_MONTH
) -> DataFrame:
    """Monthly units per product name, from its first sale month to ``end_month``."""
    series = monthly_units(orders, items, variants, products, end_month)
    return series.select("product_name", month_label("month_date").alias("month"), "units")


def trailing_mean_forecast(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    window: int = WINDOW,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Every series row with its one-step moving-average forecast."""
    series = with_trailing_mean(monthly_units(orders, items, variants, products, end_month), window)
    return series.select("product_name", month_label("month_date").alias("month"), "units", "forecast")


def _scored_test_months(
    series: DataFrame, names: DataFrame, test_months: Sequence[str], window: int
) -> DataFrame:
    """One row per (name, test month): forecast, actual and absolute error.

    The test months are a short parameter list, attached to each name with
    ``explode`` rather than a cross join.
    """
    forecast = with_trailing_mean(series, window).select(
        "product_name", month_label("month_date").alias("month"), "units", "forecast"
    )
    months = F.array(*[F.lit(m) for m in test_months])
    grid = names.select("product_name", F.explode(months).alias("month"))
    scored = grid.join(forecast, ["product_name", "month"], "left")
    return scored.select(
        "product_name",
        "month",
        "forecast",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("actual"),
        F.abs(F.col("forecast") - F.coalesce("units", F.lit(0))).alias("abs_error"),
    )


def demand_forecast(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    product_name: str,
    test_months: Sequence[str] = TEST_MONTHS,
    window: int = WINDOW,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Forecast, actual and absolute error of one name over the test months."""
    require_product_name(products, product_name)
    series = monthly_units(orders, items, variants, products, end_month, product_name)
    names = products.where(F.col("name") == product_name).select(F.col("name").alias("product_name")).distinct()
    return _scored_test_months(series, names, test_months, window).select(
        "month", "forecast", "actual", "abs_error"
    ).orderBy("month")


def forecast_summary(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    product_name: str,
    test_months: Sequence[str] = TEST_MONTHS,
    window: int = WINDOW,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Mean absolute error, rounded forecast total (halves to even) and actual
    total of one name's test months."""
    scored = demand_forecast(orders, items, variants, products, product_name, test_months, window, end_month)
    return _summary(scored, product_name)


def _summary(scored: DataFrame, product_name: str) -> DataFrame:
    return scored.agg(
        F.avg("abs_error").alias("mae"),
        F.bround(F.sum("forecast"), 0).cast("bigint").alias("forecast_sum"),
        F.sum("actual").cast("bigint").alias("actual_sum"),
    ).select(F.lit(product_name).alias("product_name"), "mae", "forecast_sum", "actual_sum")


def product_demand_forecast(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    product_name: str,
    test_months: Sequence[str] = TEST_MONTHS,
    window: int = WINDOW,
    end_month: str = END_MONTH,
    history_start: str = HISTORY_START,
    output_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The demand study of one name: its recent series with the test-month
    forecasts, and the score (as ``forecast_summary``); with ``output_dir``
    both are written there as Parquet."""
    require_product_name(products, product_name)
    # One row per month, computed once for both results.
    units = materialize(monthly_units(orders, items, variants, products, end_month, product_name))
    series = with_trailing_mean(units, window)
    is_test = F.col("month").isin(list(test_months))
    rows = (
        series.select(month_label("month_date").alias("month"), "month_date", "units", "forecast")
        .where(F.col("month_date") >= month_from_label(F.lit(history_start)))
        .select(
            "month",
            F.col("units").alias("actual"),
            is_test.alias("is_test"),
            F.when(is_test, F.col("forecast")).alias("forecast"),
            F.when(is_test, F.abs(F.col("forecast") - F.col("units"))).alias("abs_error"),
        )
        .orderBy("month")
    )
    names = orders.sparkSession.createDataFrame([(product_name,)], "product_name string")
    summary = _summary(_scored_test_months(units, names, test_months, window), product_name)
    if output_dir:
        rows.write.mode("overwrite").parquet(f"{output_dir}/series")
        summary.write.mode("overwrite").parquet(f"{output_dir}/score")
    return rows, summary


def demand_forecast_all_products(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    test_months: Sequence[str] = TEST_MONTHS,
    window: int = WINDOW,
    end_month: str = END_MONTH,
) -> DataFrame:
    """The walk-forward forecast of every product name with a series."""
    return demand_forecast_from_series(monthly_units(orders, items, variants, products, end_month), test_months, window)


def demand_forecast_from_series(
    series: DataFrame, test_months: Sequence[str] = TEST_MONTHS, window: int = WINDOW
) -> DataFrame:
    """``demand_forecast_all_products`` over monthly units already summed up."""
    return _scored_test_months(series, series.select("product_name").distinct(), test_months, window)


def forecast_errors(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    test_months: Sequence[str] = TEST_MONTHS,
    window: int = WINDOW,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Per product name: test months scored, MAE, forecast and actual totals."""
    scored = demand_forecast_all_products(orders, items, variants, products, test_months, window, end_month)
    return scored.groupBy("product_name").agg(
        F.count("forecast").alias("months_scored"),
        F.avg("abs_error").alias("mae"),
        F.bround(F.sum("forecast"), 0).cast("bigint").alias("forecast_sum"),
        F.sum("actual").cast("bigint").alias("actual_sum"),
    )


# ---------------------------------------------------------------- jobs

# Name used by the single-product jobs: the best-selling name of the catalog,
# held by several product ids.
DEFAULT_PRODUCT = "Bateria Marítima 146"


def _t(spark, data_dir):
    t = Tables(spark, data_dir)
    return t.store_orders, t.order_items, t.product_variants, t.products


def product_sales_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales_lines(*_t(spark, data_dir), DEFAULT_PRODUCT)


def monthly_product_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_product_units(*_t(spark, data_dir))


def trailing_mean_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_mean_forecast(*_t(spark, data_dir))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast(*_t(spark, data_dir), DEFAULT_PRODUCT)


def forecast_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_summary(*_t(spark, data_dir), DEFAULT_PRODUCT)


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "product_demand_forecast", data_dir)
    rows, _summary_row = product_demand_forecast(*_t(spark, data_dir), DEFAULT_PRODUCT, output_dir=out)
    return rows


def demand_forecast_all_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast_all_products(*_t(spark, data_dir))


def forecast_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_errors(*_t(spark, data_dir))


# ---------------------------------------------------------------- plain SQL statements of the same results

_SERIES = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
s AS (SELECT p.name AS product_name, CAST(date_trunc('month', o.placed_at) AS DATE) AS m, l.quantity
      FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
      JOIN products p ON p.id = v.product_id
      WHERE date_trunc('month', o.placed_at) <= DATE '2026-03-01' {{name_filter}}),
a AS (SELECT product_name, m, sum(quantity) AS units FROM s GROUP BY 1, 2),
f AS (SELECT product_name, min(m) AS first FROM a GROUP BY 1),
g AS (SELECT f.product_name, CAST(gs AS DATE) AS m
      FROM f, range(CAST(f.first AS TIMESTAMP), TIMESTAMP '2026-03-02', INTERVAL 1 MONTH) t(gs)),
series AS (SELECT g.product_name, g.m, coalesce(a.units, 0) AS units FROM g LEFT JOIN a USING (product_name, m)),
fc AS (SELECT product_name, m, strftime(m, '%Y-%m') AS month, units,
              avg(CAST(units AS DOUBLE)) OVER (PARTITION BY product_name ORDER BY m
                                               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS forecast
       FROM series)
"""

_ONE = "AND p.name = 'Bateria Marítima 146'"

MONTHLY_PRODUCT_UNITS_SQL = _SERIES.format(name_filter="") + """
SELECT product_name, month, CAST(units AS BIGINT) AS units FROM fc
"""

TRAILING_MEAN_FORECAST_SQL = _SERIES.format(name_filter="") + """
SELECT product_name, month, CAST(units AS BIGINT) AS units, forecast FROM fc
"""

_SCORED = """,
names AS (SELECT DISTINCT product_name FROM {names}),
tm AS (SELECT unnest(['2026-01', '2026-02', '2026-03']) AS month),
sc AS (SELECT n.product_name, tm.month, fc.forecast, CAST(coalesce(fc.units, 0) AS BIGINT) AS actual,
              abs(fc.forecast - coalesce(fc.units, 0)) AS abs_error
       FROM names n CROSS JOIN tm LEFT JOIN fc ON fc.product_name = n.product_name AND fc.month = tm.month)
"""

DEMAND_FORECAST_SQL = (
    _SERIES.format(name_filter=_ONE)
    + _SCORED.format(names="products WHERE name = 'Bateria Marítima 146'").replace(
        "SELECT DISTINCT product_name FROM products", "SELECT DISTINCT name AS product_name FROM products"
    )
    + "SELECT month, forecast, actual, abs_error FROM sc"
)

FORECAST_SUMMARY_SQL = (
    _SERIES.format(name_filter=_ONE)
    + _SCORED.format(names="products WHERE name = 'Bateria Marítima 146'").replace(
        "SELECT DISTINCT product_name FROM products", "SELECT DISTINCT name AS product_name FROM products"
    )
    + """SELECT 'Bateria Marítima 146' AS product_name, avg(abs_error) AS mae,
       CAST(round_even(sum(forecast), 0) AS BIGINT) AS forecast_sum, CAST(sum(actual) AS BIGINT) AS actual_sum FROM sc"""
)

PRODUCT_DEMAND_FORECAST_SQL = _SERIES.format(name_filter=_ONE) + """
SELECT month, CAST(units AS BIGINT) AS actual, month IN ('2026-01', '2026-02', '2026-03') AS is_test,
       CASE WHEN month IN ('2026-01', '2026-02', '2026-03') THEN forecast END AS forecast,
       CASE WHEN month IN ('2026-01', '2026-02', '2026-03') THEN abs(forecast - units) END AS abs_error
FROM fc WHERE m >= DATE '2025-01-01'
"""

DEMAND_FORECAST_ALL_PRODUCTS_SQL = (
    _SERIES.format(name_filter="")
    + _SCORED.format(names="series")
    + "SELECT product_name, month, forecast, actual, abs_error FROM sc"
)

FORECAST_ERRORS_SQL = (
    _SERIES.format(name_filter="")
    + _SCORED.format(names="series")
    + """SELECT product_name, count(forecast) AS months_scored, avg(abs_error) AS mae,
       CAST(round_even(sum(forecast), 0) AS BIGINT) AS forecast_sum, CAST(sum(actual) AS BIGINT) AS actual_sum
FROM sc GROUP BY product_name"""
)

PRODUCT_SALES_LINES_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES}
SELECT l.id AS order_item_id, l.order_id, p.id AS product_id, l.product_variant_id, o.placed_at,
       strftime(o.placed_at, '%Y-%m') AS month, CAST(l.quantity AS INTEGER) AS quantity
FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
JOIN products p ON p.id = v.product_id
WHERE p.name = 'Bateria Marítima 146'
"""


def seasonal_naive_forecast(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    test_months: Sequence[str] = TEST_MONTHS,
    window: int = WINDOW,
    end_month: str = END_MONTH,
    season: int = 12,
) -> DataFrame:
    """The moving-average forecast beside a seasonal naive one (the actual
    units ``season`` months earlier, null before the series start) for every
    product name and test month, with both absolute errors. The series has no
    gaps, so the seasonal value is a ``lag`` of ``season`` rows."""
    series = with_trailing_mean(monthly_units(orders, items, variants, products, end_month), window)
    w = Window.partitionBy("product_name").orderBy("month_date")
    series = series.withColumn("seasonal", F.lag(F.col("units").cast("double"), season).over(w))
    names = series.select("product_name").distinct()
    grid = names.select("product_name", F.explode(F.array(*[F.lit(m) for m in test_months])).alias("month"))
    s = series.select("product_name", month_label("month_date").alias("month"), "units", "forecast", "seasonal")
    actual = F.coalesce("units", F.lit(0))
    return grid.join(s, ["product_name", "month"], "left").select(
        "product_name",
        "month",
        actual.cast("bigint").alias("actual"),
        F.col("forecast").alias("moving_average"),
        F.col("seasonal").alias("seasonal_naive"),
        F.abs(F.col("forecast") - actual).alias("moving_average_error"),
        F.abs(F.col("seasonal") - actual).alias("seasonal_naive_error"),
    )


def seasonal_naive_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_naive_forecast(*_t(spark, data_dir))


SEASONAL_NAIVE_FORECAST_SQL = (
    _SERIES.format(name_filter="")
    + """,
sn AS (SELECT product_name, month, units, forecast,
              lag(CAST(units AS DOUBLE), 12) OVER (PARTITION BY product_name ORDER BY m) AS seasonal FROM fc),
names AS (SELECT DISTINCT product_name FROM series),
tm AS (SELECT unnest(['2026-01', '2026-02', '2026-03']) AS month)
SELECT n.product_name, tm.month, CAST(coalesce(sn.units, 0) AS BIGINT) AS actual, sn.forecast AS moving_average,
       sn.seasonal AS seasonal_naive, abs(sn.forecast - coalesce(sn.units, 0)) AS moving_average_error,
       abs(sn.seasonal - coalesce(sn.units, 0)) AS seasonal_naive_error
FROM names n CROSS JOIN tm LEFT JOIN sn ON sn.product_name = n.product_name AND sn.month = tm.month
"""
)
