"""Sales analyses: headline KPIs, channel trend, category sales and rollup,
return losses and revenue net of returns.

Orders count once per id in their latest version and lines once per id. No
status filter applies unless a caller asks for one: cancelled and draft
orders count like the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.dates import month_label
from chandlery.operators.hierarchy import hierarchy_roots
from chandlery.operators.orders import (
    distinct_lines,
    latest_orders,
    order_lines,
    with_category,
    with_product,
    with_variant_product,
)
from chandlery.plans.sql_common import DISTINCT_LINES, LATEST_ORDERS
from chandlery.sources.tables import Tables

MONEY = "decimal(22,2)"


def _channel_sum(channel: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("channel") == channel, F.col("total"))), F.lit(0)).cast(MONEY)


def sales_kpis(orders: DataFrame, customers: DataFrame, exclude_statuses: Sequence[str] = ()) -> DataFrame:
    """Revenue, orders, customers, average order, date range and per-channel
    revenue and orders, in one aggregation over the orders. The customer count
    is the distinct ids of the customers table (buyers or not), read as a
    scalar subquery."""
    o = latest_orders(orders, ["channel", "status", "total", "placed_at"])
    if exclude_statuses:
        o = o.where(~F.col("status").isin(list(exclude_statuses)))
    n_customers = customers.select(F.count_distinct("id")).scalar()
    revenue = F.sum("total")
    return o.agg(
        revenue.cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        n_customers.alias("customers"),
        F.round(revenue / F.count(F.lit(1)), 2).cast(MONEY).alias("average_order"),
        F.to_date(F.min("placed_at")).alias("first_date"),
        F.to_date(F.max("placed_at")).alias("last_date"),
        _channel_sum("pos").alias("pos_revenue"),
        F.count_if(F.col("channel") == "pos").alias("pos_orders"),
        _channel_sum("ecommerce").alias("ecommerce_revenue"),
        F.count_if(F.col("channel") == "ecommerce").alias("ecommerce_orders"),
    )


def monthly_revenue_by_channel(orders: DataFrame) -> DataFrame:
    """Revenue per month of sale for the store and online channels; months
    without orders are absent, a channel without orders in a month is 0."""
    o = latest_orders(orders, ["channel", "total", "placed_at"])
    return (
        o.groupBy(month_label("placed_at").alias("month"))
        .agg(_channel_sum("pos").alias("pos_revenue"), _channel_sum("ecommerce").alias("ecommerce_revenue"))
        .orderBy("month")
    )


def _catalog_lines(items: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct line with its product's category id (any order status,
    with or without an existing order)."""
    lines = distinct_lines(items, ["product_variant_id", "quantity", "line_total"])
    return with_product(with_variant_product(lines, variants), products, ["category_id"])


def category_sales(items: DataFrame, variants: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue and units per category name as stored (namesake categories
    merge), largest revenue first."""
    lines = with_category(_catalog_lines(items, variants, products), categories)
    return (
        lines.groupBy("category_name")
        .agg(F.sum("line_total").cast(MONEY).alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"))
        .orderBy(F.col("revenue").desc(), F.col("category_name").asc())
    )


def category_tree_rollup_sales(
    items: DataFrame, variants: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Line revenue and units rolled up to the root of each category's tree.

    Lines are first reduced to one row per category (partial aggregation), so
    only the category totals meet the root mapping.
    """
    per_category = (
        _catalog_lines(items, variants, products)
        .groupBy("category_id")
        .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("quantity"))
    )
    roots = hierarchy_roots(categories).withColumnRenamed("node_id", "category_id")
    names = categories.select(F.col("id").alias("root_id"), F.col("name").alias("root_name")).dropDuplicates(
        ["root_id"]
    )
    return (
        per_category.join(roots, "category_id", "inner")
        .groupBy("root_id")
        .agg(
            F.count_distinct("category_id").alias("categories"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("quantity"),
        )
        .join(names, "root_id", "left")
        .select(F.col("root_id").alias("root_category_id"), "root_name", "categories", "revenue", "quantity")
    )


def monthly_category_revenue(
    orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue and units per month of sale and category."""
    lines = order_lines(orders, items, ["placed_at"], ["product_variant_id", "quantity", "line_total"])
    lines = with_category(with_product(with_variant_product(lines, variants), products, ["category_id"]), categories)
    return lines.groupBy(month_label("placed_at").alias("month"), "category_id", "category_name").agg(
        F.sum("line_total").cast(MONEY).alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity")
    )


def return_loss_by_product(
    return_items: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame, top: int = 10
) -> DataFrame:
    """The ``top`` product names by refunded value (quantity times unit
    refund), over every return line whatever its action or return status.
    Namesake products merge; the loss is ranked unrounded, shown in cents."""
    r = return_items.select(
        F.col("order_item_id"), (F.col("quantity") * F.col("unit_refund_amount")).alias("loss")
    )
    lines = distinct_lines(items, ["product_variant_id"], by="id").select(
        F.col("id").alias("order_item_id"), "product_variant_id"
    )
    named = with_product(with_variant_product(r.join(lines, "order_item_id", "inner"), variants), products, ["name"])
    ranked = (
        named.groupBy(F.col("name").alias("product_name"))
        .agg(F.sum("loss").alias("loss"))
        .orderBy(F.col("loss").desc(), F.col("product_name").asc())
        .limit(top)
    )
    w = Window.orderBy(F.col("loss").desc(), F.col("product_name").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_name",
        F.round("loss", 2).cast(MONEY).alias("loss"),
    )


def net_revenue_after_returns(orders: DataFrame, items: DataFrame, return_items: DataFrame) -> DataFrame:
    """Monthly gross revenue, returned value and net revenue; returns count in
    the month their order was placed."""
    o = latest_orders(orders, ["total", "placed_at"]).withColumn("month", month_label("placed_at"))
    gross = o.groupBy("month").agg(F.sum("total").alias("gross"))
    lines = distinct_lines(items, [], by="id").select(F.col("id").alias("order_item_id"), "order_id")
    refunds = return_items.select("order_item_id", (F.col("quantity") * F.col("unit_refund_amount")).alias("value"))
    returned = (
        refunds.join(lines, "order_item_id", "inner")
        .join(o.select(F.col("id").alias("order_id"), "month"), "order_id", "inner")
        .groupBy("month")
        .agg(F.round(F.sum("value"), 2).alias("returned"))
    )
    joined = gross.join(returned, "month", "left").withColumn("returned", F.coalesce("returned", F.lit(0)))
    return joined.select(
        "month",
        F.col("gross").cast(MONEY).alias("gross"),
        F.col("returned").cast(MONEY).alias("returned"),
        (F.col("gross") - F.col("returned")).cast("decimal(23,2)").alias("net"),
    ).orderBy("month")


# ---------------------------------------------------------------- jobs


def sales_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales_kpis(t.store_orders, t.customers)


def monthly_revenue_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_by_channel(Tables(spark, data_dir).store_orders)


def category_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return category_sales(t.order_items, t.product_variants, t.products, t.categories)


def category_tree_rollup_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return category_tree_rollup_sales(t.order_items, t.product_variants, t.products, t.categories)


def monthly_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return monthly_category_revenue(t.store_orders, t.order_items, t.product_variants, t.products, t.categories)


def return_loss_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return return_loss_by_product(t.return_items, t.order_items, t.product_variants, t.products)


def net_revenue_after_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return net_revenue_after_returns(t.store_orders, t.order_items, t.return_items)


# ---------------------------------------------------------------- plain SQL statements of the same results

SALES_KPIS_SQL = f"""
WITH {LATEST_ORDERS}
SELECT CAST(sum(total) AS DECIMAL(22,2)) AS revenue, count(*) AS orders,
       (SELECT count(DISTINCT id) FROM customers) AS customers,
       CAST(round(sum(total) / count(*), 2) AS DECIMAL(22,2)) AS average_order,
       CAST(min(placed_at) AS DATE) AS first_date, CAST(max(placed_at) AS DATE) AS last_date,
       CAST(coalesce(sum(total) FILTER (WHERE channel = 'pos'), 0) AS DECIMAL(22,2)) AS pos_revenue,
       count(*) FILTER (WHERE channel = 'pos') AS pos_orders,
       CAST(coalesce(sum(total) FILTER (WHERE channel = 'ecommerce'), 0) AS DECIMAL(22,2)) AS ecommerce_revenue,
       count(*) FILTER (WHERE channel = 'ecommerce') AS ecommerce_orders
FROM o
"""

MONTHLY_REVENUE_BY_CHANNEL_SQL = f"""
WITH {LATEST_ORDERS}
SELECT strftime(placed_at, '%Y-%m') AS month,
       CAST(coalesce(sum(total) FILTER (WHERE channel = 'pos'), 0) AS DECIMAL(22,2)) AS pos_revenue,
       CAST(coalesce(sum(total) FILTER (WHERE channel = 'ecommerce'), 0) AS DECIMAL(22,2)) AS ecommerce_revenue
FROM o GROUP BY 1
"""

CATEGORY_SALES_SQL = f"""
WITH {DISTINCT_LINES}
SELECT c.name AS category_name, CAST(sum(l.line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM l JOIN product_variants v ON v.id = l.product_variant_id JOIN products p ON p.id = v.product_id
JOIN categories c ON c.id = p.category_id
GROUP BY c.name
"""

CATEGORY_TREE_ROLLUP_SALES_SQL = f"""
WITH RECURSIVE {DISTINCT_LINES},
walk(node, cur, depth) AS (
    SELECT id, id, 0 FROM categories
    UNION ALL
    SELECT w.node, c.parent_category_id, w.depth + 1
    FROM walk w JOIN categories c ON c.id = w.cur
    WHERE c.parent_category_id IS NOT NULL
      AND c.parent_category_id IN (SELECT id FROM categories)
      AND w.depth < (SELECT 2 * count(*) FROM categories)
),
last AS (SELECT node, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY node),
root AS (
    SELECT l.node,
           CASE WHEN l.depth < (SELECT 2 * count(*) FROM categories) THEN l.cur
                ELSE (SELECT min(w2.cur) FROM walk w2 WHERE w2.node = l.cur) END AS root_id
    FROM last l
),
lc AS (SELECT p.category_id, l.line_total, l.quantity
       FROM l JOIN product_variants v ON v.id = l.product_variant_id JOIN products p ON p.id = v.product_id)
SELECT r.root_id AS root_category_id, rc.name AS root_name, count(DISTINCT lc.category_id) AS categories,
       CAST(sum(lc.line_total) AS DECIMAL(22,2)) AS revenue, CAST(sum(lc.quantity) AS BIGINT) AS quantity
FROM lc JOIN root r ON r.node = lc.category_id LEFT JOIN categories rc ON rc.id = r.root_id
GROUP BY r.root_id, rc.name
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES}
SELECT strftime(o.placed_at, '%Y-%m') AS month, c.id AS category_id, c.name AS category_name,
       CAST(sum(l.line_total) AS DECIMAL(22,2)) AS revenue, CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
JOIN products p ON p.id = v.product_id JOIN categories c ON c.id = p.category_id
GROUP BY 1, 2, 3
"""

RETURN_LOSS_BY_PRODUCT_SQL = f"""
WITH {DISTINCT_LINES},
x AS (SELECT p.name AS product_name, sum(r.quantity * r.unit_refund_amount) AS loss
      FROM return_items r JOIN l ON l.id = r.order_item_id
      JOIN product_variants v ON v.id = l.product_variant_id JOIN products p ON p.id = v.product_id
      GROUP BY p.name ORDER BY loss DESC, product_name LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY loss DESC, product_name) AS INTEGER) AS rank, product_name,
       CAST(round(loss, 2) AS DECIMAL(22,2)) AS loss
FROM x
"""

NET_REVENUE_AFTER_RETURNS_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
g AS (SELECT strftime(placed_at, '%Y-%m') AS month, sum(total) AS gross FROM o GROUP BY 1),
r AS (SELECT strftime(o.placed_at, '%Y-%m') AS month, round(sum(ri.quantity * ri.unit_refund_amount), 2) AS returned
      FROM return_items ri JOIN l ON l.id = ri.order_item_id JOIN o ON o.id = l.order_id GROUP BY 1)
SELECT g.month, CAST(g.gross AS DECIMAL(22,2)) AS gross, CAST(coalesce(r.returned, 0) AS DECIMAL(22,2)) AS returned,
       CAST(g.gross - coalesce(r.returned, 0) AS DECIMAL(23,2)) AS net
FROM g LEFT JOIN r USING (month)
"""


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Approved payments per month of payment and method: count and amount.
    Payments without a payment time (pending, refused) are left out."""
    approved = payments.where((F.col("status") == "approved") & F.col("paid_at").isNotNull())
    return approved.groupBy(month_label("paid_at").alias("month"), "method").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount")
    )


def category_return_rate(
    orders: DataFrame, items: DataFrame, return_items: DataFrame, variants: DataFrame, products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Sold and returned units and value per month of sale and category, with
    the returned share of units. Returns count in the month their order was
    placed, like revenue net of returns; every return line counts."""
    lines = order_lines(orders, items, ["placed_at"], ["product_variant_id", "quantity", "line_total"])
    lines = with_category(with_product(with_variant_product(lines, variants), products, ["category_id"]), categories)
    lines = lines.withColumn("month", month_label("placed_at"))
    sold = lines.groupBy("month", "category_id", "category_name").agg(
        F.sum("quantity").cast("bigint").alias("sold_units"), F.sum("line_total").cast(MONEY).alias("sold_value")
    )
    refunds = return_items.groupBy("order_item_id").agg(
        F.sum("quantity").alias("rq"), F.sum(F.col("quantity") * F.col("unit_refund_amount")).alias("rv")
    )
    returned = (
        lines.select("order_item_id", "month", "category_id")
        .join(refunds, "order_item_id", "inner")
        .groupBy("month", "category_id")
        .agg(F.sum("rq").alias("returned_units"), F.round(F.sum("rv"), 2).alias("returned_value"))
    )
    j = sold.join(returned, ["month", "category_id"], "left")
    return j.select(
        "month",
        "category_id",
        "category_name",
        "sold_units",
        "sold_value",
        F.coalesce("returned_units", F.lit(0)).cast("decimal(22,3)").alias("returned_units"),
        F.coalesce("returned_value", F.lit(0)).cast(MONEY).alias("returned_value"),
        F.try_divide(F.coalesce("returned_units", F.lit(0)).cast("double"), F.col("sold_units")).alias(
            "unit_return_rate"
        ),
    )


def payment_method_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_mix(Tables(spark, data_dir).payments)


def category_return_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return category_return_rate(
        t.store_orders, t.order_items, t.return_items, t.product_variants, t.products, t.categories
    )


PAYMENT_METHOD_MIX_SQL = """
SELECT strftime(paid_at, '%Y-%m') AS month, method, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM payments WHERE status = 'approved' AND paid_at IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_RETURN_RATE_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
x AS (SELECT l.id AS order_item_id, strftime(o.placed_at, '%Y-%m') AS month, c.id AS category_id, c.name AS category_name,
             l.quantity, l.line_total
      FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
      JOIN products p ON p.id = v.product_id JOIN categories c ON c.id = p.category_id),
s AS (SELECT month, category_id, category_name, sum(quantity) AS sold_units, sum(line_total) AS sold_value
      FROM x GROUP BY 1, 2, 3),
r AS (SELECT x.month, x.category_id, sum(ri.quantity) AS returned_units,
             round(sum(ri.quantity * ri.unit_refund_amount), 2) AS returned_value
      FROM return_items ri JOIN x ON x.order_item_id = ri.order_item_id GROUP BY 1, 2)
SELECT s.month, s.category_id, s.category_name, CAST(s.sold_units AS BIGINT) AS sold_units,
       CAST(s.sold_value AS DECIMAL(22,2)) AS sold_value,
       CAST(coalesce(r.returned_units, 0) AS DECIMAL(22,3)) AS returned_units,
       CAST(coalesce(r.returned_value, 0) AS DECIMAL(22,2)) AS returned_value,
       CAST(coalesce(r.returned_units, 0) AS DOUBLE) / s.sold_units AS unit_return_rate
FROM s LEFT JOIN r USING (month, category_id)
"""
