"""Who comes back, how often, and which customers are alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.dates import month_label, month_start, seconds_between
from chandlery.operators.calendar import month_sequence
from chandlery.operators.orders import latest_orders
from chandlery.plans.sql_common import LATEST_ORDERS
from chandlery.session import materialize
from chandlery.sources.tables import Tables

SEGMENTS = 4
# Starting points tried for the segments; the tightest result counts.
STARTS = 3


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Orders, last order and median days between consecutive orders of every
    customer with at least two.

    Intervals within one day and those from one day with orders to the next are
    taken apart, so no task sorts more of a customer than a day's orders or the
    days themselves. The median keeps a count for each different interval; as
    a customer's intervals add up to their time as a customer, there are only some
    20,000 different ones in seven years, whatever the number of orders.
    """
    o = latest_orders(orders, ["customer_id", "placed_at"]).withColumn("day", F.to_date("placed_at"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("placed_at")
    within = o.select("customer_id", seconds_between(F.lag("placed_at").over(in_day), F.col("placed_at")).alias("seconds"))
    days = o.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.min("placed_at").alias("first"), F.max("placed_at").alias("last")
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    between = days.select("customer_id", seconds_between(F.lag("last").over(by_day), F.col("first")).alias("seconds"))
    intervals = within.union(between).where("seconds is not null").groupBy("customer_id")
    medians = intervals.agg((F.median(F.col("seconds").cast("double")) / 86400).alias("median_days"))
    totals = days.groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.max("last").alias("last_placed_at"))
    return totals.join(medians, "customer_id").select("customer_id", "orders", "last_placed_at", "median_days")


def scaled_figures(figures: DataFrame) -> DataFrame:
    """Add ``scaled``: the logarithms of recency, orders and average ticket, each
    with mean 0 and variance 1 over all customers (0 where all are equal)."""
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in ("recency_days", "orders", "average_ticket")]
    spread = figures.agg(*[f(x).alias(f"{n}{i}") for i, x in enumerate(logs) for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    scaled = [(x - F.lit(spread[f"m{i}"])) / F.lit(spread[f"s{i}"]) if spread[f"s{i}"] else F.lit(0.0) for i, x in enumerate(logs)]
    return figures.withColumn("scaled", F.array(*scaled))


def customer_segments(orders: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Group all customers with an order by recency, order count and average
    ticket, with k-means on their scaled logarithms.

    Returns ``customer_id``, ``recency_days`` (before the newest order of all),
    ``orders``, ``average_ticket`` and ``segment``, numbered from the highest mean
    ticket down. Fewer different customers than ``segments`` give fewer segments.
    """
    o = latest_orders(orders, ["customer_id", "total", "placed_at"])
    figures = materialize(
        o.groupBy("customer_id").agg(
            F.max(F.to_date("placed_at")).alias("last"),
            F.count(F.lit(1)).alias("orders"),
            (F.sum("total").cast("double") / F.count(F.lit(1))).alias("average_ticket"),
        )
    )
    newest = figures.agg(F.max("last")).first()[0]
    figures = figures.select(
        "customer_id", F.date_diff(F.lit(newest), "last").alias("recency_days"), "orders", "average_ticket"
    )
    if newest is None:
        return figures.withColumn("segment", F.lit(0))
    points = materialize(scaled_figures(figures).withColumn("features", array_to_vector("scaled")).drop("scaled"))
    models = [KMeans(k=segments, seed=seed, maxIter=50).fit(points) for seed in range(STARTS)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    grouped = best.transform(points)
    by_ticket = Window.orderBy(F.desc("mean_ticket"), "prediction")
    # One row for each segment.
    names = grouped.groupBy("prediction").agg(F.avg("average_ticket").alias("mean_ticket"))
    names = names.select("prediction", F.row_number().over(by_ticket).alias("segment"))
    return grouped.join(F.broadcast(names), "prediction").select(*figures.columns, "segment")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers won in each month buy again in the months after, and what they spend.

    A customer belongs to the month of their first order. Every cohort has a row for
    each month up to that of the newest order of all, also for months without orders:
    ``cohort, months_since, customers, active, retention, revenue``.
    """
    o = latest_orders(orders, ["customer_id", "placed_at", "total"])
    monthly = o.groupBy("customer_id", month_start("placed_at").alias("month")).agg(F.sum("total").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    # A few thousand rows at most: months times months.
    active = materialize(
        monthly.withColumn("cohort", first)
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    )
    newest = active.agg(F.max("month")).first()[0]
    months = F.explode(month_sequence(F.col("cohort"), F.lit(newest).cast("date"))).alias("month")
    grid = active.where("month = cohort").select("cohort", F.col("active").alias("customers"), months)
    found = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        month_label("cohort").alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "customers",
        found.alias("active"),
        (found / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def repeat_purchase_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_purchase_interval(Tables(spark, data_dir).store_orders)


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohort_retention(Tables(spark, data_dir).store_orders)


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(Tables(spark, data_dir).store_orders)


REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH {LATEST_ORDERS},
g AS (
    SELECT customer_id, placed_at,
        epoch(placed_at) - lag(epoch(placed_at)) OVER (PARTITION BY customer_id ORDER BY placed_at) AS seconds
    FROM o
)
SELECT customer_id, count(*) AS orders, max(placed_at) AS last_placed_at, median(seconds) / 86400 AS median_days
FROM g GROUP BY customer_id HAVING count(*) > 1
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {LATEST_ORDERS},
c AS (SELECT customer_id, date_trunc('month', min(placed_at)) AS cohort FROM o GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort),
grid AS (
    SELECT cohort, customers, unnest(generate_series(CAST(cohort AS TIMESTAMP),
        (SELECT CAST(date_trunc('month', max(placed_at)) AS TIMESTAMP) FROM o), INTERVAL 1 MONTH)) AS month
    FROM sizes
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
    any_value(g.customers) AS customers, count(DISTINCT s.customer_id) AS active,
    count(DISTINCT s.customer_id) / any_value(g.customers) AS retention, coalesce(sum(s.total), 0) AS revenue
FROM grid g
LEFT JOIN (SELECT o.customer_id, o.total, o.placed_at, c.cohort FROM o JOIN c USING (customer_id)) s
    ON s.cohort = g.cohort AND date_trunc('month', s.placed_at) = g.month
GROUP BY g.cohort, g.month
"""
