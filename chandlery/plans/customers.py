"""Customer analyses: ticket, category diversity, loyalty and gross profit.

Order totals are summed per customer *before* any join to lines, so an order
with several lines is never counted several times. The loyalty ranking breaks
ties on ascending customer id and rounds only for display.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.operators.orders import (
    distinct_lines,
    latest_orders,
    order_lines,
    with_category,
    with_product,
    with_variant_product,
)
from chandlery.plans.sql_common import DISTINCT_LINES, LATEST_ORDERS
from chandlery.session import job_folder, materialize
from chandlery.sources.tables import Tables

MONEY = "decimal(22,2)"


def customer_ticket(orders: DataFrame) -> DataFrame:
    """Revenue, order count and average order value per ordering customer."""
    o = latest_orders(orders, ["customer_id", "total"])
    return o.groupBy("customer_id").agg(
        F.sum("total").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("average_ticket"),
    )


def customer_category_diversity(
    orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame
) -> DataFrame:
    """Distinct product categories bought per customer (categories as stored,
    not rolled up to their parents). Spark plans the distinct count as a
    partial aggregation on (customer, category) first, so a customer holding a
    large share of the orders is reduced map-side."""
    lines = order_lines(orders, items, ["customer_id"], ["product_variant_id"])
    lines = with_product(with_variant_product(lines, variants), products, ["category_id"])
    return lines.groupBy("customer_id").agg(F.count_distinct("category_id").alias("diversity"))


def loyal_customers_from(ticket: DataFrame, diversity: DataFrame, min_diversity: int = 13, top: int = 10) -> DataFrame:
    """Rank customers with at least ``min_diversity`` categories by unrounded
    average ticket (descending, then id) and keep ``top`` of them.

    The top-k runs as a per-partition take-ordered followed by a merge of at
    most ``top`` rows per partition; the rank is numbered on those rows only.
    """
    exact_avg = F.col("revenue") / F.col("orders")
    picked = (
        ticket.join(diversity, "customer_id", "inner")
        .where(F.col("diversity") >= min_diversity)
        .withColumn("_avg", exact_avg)
        .orderBy(F.col("_avg").desc(), F.col("customer_id").asc())
        .limit(top)
    )
    w = Window.orderBy(F.col("_avg").desc(), F.col("customer_id").asc())
    return picked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "revenue",
        "orders",
        F.round(F.col("_avg"), 2).cast(MONEY).alias("average_ticket"),
        "diversity",
    )


def loyal_customers(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    min_diversity: int = 13,
    top: int = 10,
) -> DataFrame:
    """Top customers by average order value among those buying from at least
    ``min_diversity`` distinct categories."""
    return loyal_customers_from(
        customer_ticket(orders),
        customer_category_diversity(orders, items, variants, products),
        min_diversity,
        top,
    )


def loyal_category_mix_from(
    loyal: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Units per category over every order of the given customers.

    The customer set has at most ``top`` rows, a bound fixed by the caller, so
    it is broadcast into the semi-join instead of shuffling the lines.
    """
    chosen = F.broadcast(loyal.select("customer_id"))
    o = latest_orders(orders, ["customer_id"]).join(chosen, "customer_id", "left_semi")
    lines = distinct_lines(items, ["product_variant_id", "quantity"]).join(
        o.withColumnRenamed("id", "order_id"), "order_id", "inner"
    )
    lines = with_category(with_product(with_variant_product(lines, variants), products, ["category_id"]), categories)
    return (
        lines.groupBy("category_id", "category_name")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .orderBy(F.col("units").desc(), F.col("category_id").asc())
    )


def loyal_category_mix(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    min_diversity: int = 13,
    top: int = 10,
) -> DataFrame:
    """Units bought per category by the loyal customers only, largest first."""
    loyal = loyal_customers(orders, items, variants, products, min_diversity, top)
    return loyal_category_mix_from(loyal, orders, items, variants, products, categories)


def loyal_customers_report(
    t: Tables, min_diversity: int = 13, top: int = 10, output_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The loyalty study: the ranked loyal customers and their category mix.

    Order totals are summed per customer before any line is joined. The lines
    joined to their latest order and category are computed once and kept
    (memory, then local disk) for both the diversity count and the mix, so
    the order and line tables are read and shuffled a single time. The
    ranking is tiny and is checkpointed to the shared folder. With
    ``output_dir`` both results are written there as Parquet.
    """
    lines = order_lines(t.store_orders, t.order_items, ["customer_id"], ["product_variant_id", "quantity"])
    lines = with_product(with_variant_product(lines, t.product_variants), t.products, ["category_id"])
    lines = lines.select("customer_id", "category_id", "quantity").persist(StorageLevel.MEMORY_AND_DISK)
    diversity = lines.groupBy("customer_id").agg(F.count_distinct("category_id").alias("diversity"))
    loyal = materialize(loyal_customers_from(customer_ticket(t.store_orders), diversity, min_diversity, top))
    names = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    mix = (
        lines.join(F.broadcast(loyal.select("customer_id")), "customer_id", "left_semi")
        .join(names, "category_id", "inner")
        .groupBy("category_id", "category_name")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .orderBy(F.col("units").desc(), F.col("category_id").asc())
    )
    if output_dir:
        loyal.write.mode("overwrite").parquet(f"{output_dir}/loyal_customers")
        mix.write.mode("overwrite").parquet(f"{output_dir}/loyal_category_mix")
        lines.unpersist()
    return loyal, mix


def customer_profit(orders: DataFrame, items: DataFrame, variants: DataFrame) -> DataFrame:
    """Gross profit per buying customer at each variant's current cost,
    ignoring discounts, taxes and returns."""
    lines = order_lines(orders, items, ["customer_id"], ["product_variant_id", "quantity", "unit_price", "line_total"])
    lines = with_variant_product(lines, variants, ["cost_price"])
    margin = (F.col("unit_price") - F.col("cost_price")) * F.col("quantity")
    return lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast(MONEY).alias("revenue"),
        F.sum(margin).cast("decimal(24,2)").alias("profit"),
    )


def customer_profit_top(
    orders: DataFrame, items: DataFrame, variants: DataFrame, customers: DataFrame, top: int = 10
) -> DataFrame:
    """The ``top`` customers by gross profit, with their legal names attached
    after the ranking. The ranking has at most ``top`` rows, so it is
    broadcast into the customers scan and only their rows are read back; the
    customers table is never shuffled."""
    ranked = (
        customer_profit(orders, items, variants)
        .select("customer_id", "profit")
        .orderBy(F.col("profit").desc(), F.col("customer_id").asc())
        .limit(top)
    )
    names = (
        customers.select(F.col("id").alias("customer_id"), "legal_name")
        .join(F.broadcast(ranked.select("customer_id")), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.min("legal_name").alias("legal_name"))
    )
    w = Window.orderBy(F.col("profit").desc(), F.col("customer_id").asc())
    return ranked.join(names, "customer_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "legal_name", "profit"
    )


# ---------------------------------------------------------------- jobs


def customer_ticket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ticket(Tables(spark, data_dir).store_orders)


def customer_category_diversity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_category_diversity(t.store_orders, t.order_items, t.product_variants, t.products)


def loyal_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyal_customers(t.store_orders, t.order_items, t.product_variants, t.products)


def loyal_category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyal_category_mix(t.store_orders, t.order_items, t.product_variants, t.products, t.categories)


def loyal_customers_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "loyal_customers_report", data_dir)
    loyal, _mix = loyal_customers_report(Tables(spark, data_dir), output_dir=out)
    return loyal


def customer_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_profit(t.store_orders, t.order_items, t.product_variants)


def customer_profit_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_profit_top(t.store_orders, t.order_items, t.product_variants, t.customers)


# ---------------------------------------------------------------- plain SQL statements of the same results

CUSTOMER_TICKET_SQL = f"""
WITH {LATEST_ORDERS}
SELECT customer_id, CAST(sum(total) AS DECIMAL(22,2)) AS revenue, count(*) AS orders,
       CAST(sum(total) AS DOUBLE) / count(*) AS average_ticket
FROM o GROUP BY customer_id
"""

CUSTOMER_CATEGORY_DIVERSITY_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES}
SELECT o.customer_id, count(DISTINCT p.category_id) AS diversity
FROM l JOIN o ON o.id = l.order_id
JOIN product_variants v ON v.id = l.product_variant_id
JOIN products p ON p.id = v.product_id
GROUP BY o.customer_id
"""

LOYAL_CUSTOMERS_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
t AS (SELECT customer_id, sum(total) AS revenue, count(*) AS orders FROM o GROUP BY customer_id),
d AS (SELECT o.customer_id, count(DISTINCT p.category_id) AS diversity
      FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
      JOIN products p ON p.id = v.product_id GROUP BY o.customer_id),
r AS (SELECT t.*, d.diversity, t.revenue / t.orders AS avg_exact FROM t JOIN d USING (customer_id)
      WHERE d.diversity >= 13 ORDER BY avg_exact DESC, customer_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY avg_exact DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, orders,
       CAST(round(revenue / orders, 2) AS DECIMAL(22,2)) AS average_ticket, diversity
FROM r
"""

LOYAL_CATEGORY_MIX_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
t AS (SELECT customer_id, sum(total) AS revenue, count(*) AS orders FROM o GROUP BY customer_id),
d AS (SELECT o.customer_id, count(DISTINCT p.category_id) AS diversity
      FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
      JOIN products p ON p.id = v.product_id GROUP BY o.customer_id),
r AS (SELECT t.customer_id FROM t JOIN d USING (customer_id) WHERE d.diversity >= 13
      ORDER BY t.revenue / t.orders DESC, customer_id LIMIT 10)
SELECT c.id AS category_id, c.name AS category_name, CAST(sum(l.quantity) AS BIGINT) AS units
FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
JOIN products p ON p.id = v.product_id JOIN categories c ON c.id = p.category_id
WHERE o.customer_id IN (SELECT customer_id FROM r)
GROUP BY c.id, c.name
"""

CUSTOMER_PROFIT_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES}
SELECT o.customer_id, count(*) AS lines_count, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(sum((l.unit_price - v.cost_price) * l.quantity) AS DECIMAL(24,2)) AS profit
FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
GROUP BY o.customer_id
"""

CUSTOMER_PROFIT_TOP_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
p AS (SELECT o.customer_id, sum((l.unit_price - v.cost_price) * l.quantity) AS profit
      FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
      GROUP BY o.customer_id ORDER BY profit DESC, customer_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY p.profit DESC, p.customer_id) AS INTEGER) AS rank, p.customer_id,
       c.legal_name, CAST(p.profit AS DECIMAL(24,2)) AS profit
FROM p LEFT JOIN customers c ON c.id = p.customer_id
"""


def customer_recency_frequency(orders: DataFrame, as_of) -> DataFrame:
    """Per customer with an order placed on or before ``as_of``: date of the
    last order, days from it to ``as_of``, order count and revenue (latest
    version of each order, all statuses). The basis of a recency/frequency
    segmentation of the customer base."""
    ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    o = latest_orders(orders, ["customer_id", "total", "placed_at"]).where(F.col("placed_at") <= ts)
    return o.groupBy("customer_id").agg(
        F.to_date(F.max("placed_at")).alias("last_order_date"),
        F.datediff(F.to_date(ts), F.to_date(F.max("placed_at"))).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast(MONEY).alias("revenue"),
    )


def customer_recency_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    import datetime as dt

    return customer_recency_frequency(Tables(spark, data_dir).store_orders, dt.datetime(2025, 12, 31, 23, 59, 59))


CUSTOMER_RECENCY_FREQUENCY_SQL = f"""
WITH {LATEST_ORDERS}
SELECT customer_id, CAST(max(placed_at) AS DATE) AS last_order_date,
       CAST(DATE '2025-12-31' - CAST(max(placed_at) AS DATE) AS INTEGER) AS recency_days,
       count(*) AS orders, CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM o WHERE placed_at <= TIMESTAMP '2025-12-31 23:59:59' GROUP BY customer_id
"""
