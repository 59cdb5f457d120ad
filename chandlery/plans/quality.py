"""Data-quality profiling of the orders export and its reconciliations.

Profiles read the rows *as given* (repeats included), since they describe the
export itself; reconciliations compare the latest version of each order with
its lines and payments. Every profile is one aggregation pass, map-side
combined, returning a handful of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.dates import month_label
from chandlery.operators.orders import distinct_lines, latest_orders
from chandlery.operators.quantiles import approx_quartiles, exact_quantiles, fence_values, iqr_fences, outside
from chandlery.plans.sql_common import DISTINCT_LINES, LATEST_ORDERS
from chandlery.session import job_folder, materialize
from chandlery.sources.publish import write_csv_quoted
from chandlery.sources.tables import ERP_TABLES, Tables

MONEY_COLUMNS = ("subtotal", "discount_amount", "total")


def order_totals_summary(orders: DataFrame) -> DataFrame:
    """Row count, entry date range and min, max and mean order total."""
    return orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.try_divide(F.sum("total").cast("double"), F.count(F.lit(1))).alias("mean_total"),
    )


def order_total_outliers(orders: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation) and the totals outside the
    1.5 IQR fences."""
    return iqr_fences(orders, "total", exact_quantiles(orders, "total", [0.25, 0.75]))


def approx_order_total_outliers(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fences from sketch quartiles whose ranks are within rows/accuracy of the
    exact positions; for tables too large to bracket exactly."""
    return iqr_fences(orders, "total", approx_quartiles(orders, "total", accuracy))


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and rate of every column of every table, one aggregation per
    table; empty or blank strings are values, not nulls."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        )
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns])
            ).alias("c"),
        )
        parts.append(
            stacked.select(
                "table_name",
                F.col("c.column_name").alias("column_name"),
                "rows",
                F.col("c.nulls").alias("nulls"),
                F.try_divide(F.col("c.nulls").cast("double"), F.col("rows")).alias("null_rate"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_total_sign_profile(orders: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Zero, negative and missing values of each money column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c) == 0).alias(f"{c}__zero"),
            F.count_if(F.col(c) < 0).alias(f"{c}__neg"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    counts = orders.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__zero").alias("zero_values"),
                    F.col(f"{c}__neg").alias("negative_values"),
                    F.col(f"{c}__null").alias("null_values"),
                )
                for c in columns
            ]
        )
    ).alias("c")
    return counts.select("rows", rows).select(
        "c.column_name", "rows", "c.zero_values", "c.negative_values", "c.null_values"
    )


def future_dated_orders(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows entered strictly after ``as_of``, and their distinct ids."""
    ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    future = F.col("created_at") > ts
    return orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(future).alias("future_rows"),
        F.count_distinct(F.when(future, F.col("id"))).alias("future_ids"),
        F.max("created_at").alias("last_created"),
    ).select(ts.alias("as_of"), "rows", "future_rows", "future_ids", "last_created")


def order_date_consistency(orders: DataFrame) -> DataFrame:
    """Sale time against entry time: reversed, differing and late rows."""
    placed, created = F.col("placed_at"), F.col("created_at")
    return orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(placed > created).alias("placed_after_created"),
        F.count_if(created != placed).alias("created_differs"),
        F.count_if(created > placed + F.expr("INTERVAL 24 HOURS")).alias("entered_late"),
        F.max(F.timestamp_diff("SECOND", placed, created)).alias("max_entry_lag_seconds"),
    )


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names held by two or more product ids, compared exactly as stored."""
    return (
        products.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("id").alias("id_count"), F.sort_array(F.collect_set("id")).alias("product_ids"))
        .where(F.col("id_count") >= 2)
    )


def salesperson_coverage_by_channel(orders: DataFrame) -> DataFrame:
    """Orders without a salesperson per channel (online orders never have one)."""
    o = latest_orders(orders, ["channel", "salesperson_id"])
    return o.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("salesperson_id").isNull()).alias("without_salesperson"),
    ).withColumn("null_rate", F.try_divide(F.col("without_salesperson").cast("double"), F.col("orders")))


def orders_quality_diagnosis(orders: DataFrame, as_of: dt.datetime, output_dir: str | None = None) -> DataFrame:
    """The orders diagnosis as one row; with ``output_dir`` it is exported as
    CSV with a header and every field quoted."""
    ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    fences = fence_values(exact_quantiles(orders, "total", [0.25, 0.75]))
    total = F.col("total").cast("double")
    row = orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.try_divide(F.sum("total").cast("double"), F.count(F.lit(1))).alias("mean_total"),
        F.count_if(F.col("salesperson_id").isNull()).alias("null_salesperson"),
        F.count_if(F.col("total") == 0).alias("zero_totals"),
        F.count_if(F.col("total") < 0).alias("negative_totals"),
        F.count_if(outside(total, fences)).alias("outliers"),
        F.count_if(F.col("created_at") > ts).alias("future_rows"),
        F.count_if(F.col("created_at") != F.col("placed_at")).alias("created_differs"),
    ).select(
        "rows",
        "distinct_ids",
        (F.col("rows") - F.col("distinct_ids")).alias("repeated_id_rows"),
        "first_created",
        "last_created",
        "min_total",
        "max_total",
        "mean_total",
        "null_salesperson",
        "zero_totals",
        "negative_totals",
        "outliers",
        "future_rows",
        "created_differs",
    )
    if output_dir:
        row = materialize(row)
        write_csv_quoted(row.coalesce(1), f"{output_dir}/orders_quality_diagnosis")
    return row


def approx_monthly_distinct_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact monthly order count and a HyperLogLog++ estimate of distinct
    buyers (relative standard deviation ``rsd``); the sketch merges map-side,
    so a heavy customer or month costs nothing extra."""
    o = latest_orders(orders, ["customer_id", "placed_at"])
    return o.groupBy(month_label("placed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", rsd).alias("buyers")
    )


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose subtotal differs from the sum of their lines, or whose
    total differs from subtotal minus discount. Lines are summed per order
    first, so only one row per order meets the order header."""
    o = latest_orders(orders, ["subtotal", "discount_amount", "total"]).withColumnRenamed("id", "order_id")
    per_order = distinct_lines(items, ["line_total"]).groupBy("order_id").agg(
        F.sum("line_total").alias("lines_total"), F.count(F.lit(1)).alias("line_count")
    )
    j = o.join(per_order, "order_id", "left").select(
        "order_id",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "subtotal",
        F.coalesce("lines_total", F.lit(0)).cast("decimal(22,2)").alias("lines_total"),
        "discount_amount",
        "total",
    )
    j = j.withColumn("subtotal_gap", (F.col("subtotal") - F.col("lines_total")).cast("decimal(23,2)")).withColumn(
        "total_gap", (F.col("total") - (F.col("subtotal") - F.col("discount_amount"))).cast("decimal(14,2)")
    )
    return j.where((F.col("subtotal_gap") != 0) | (F.col("total_gap") != 0))


def outlier_order_review(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with a total outside the outlier fences, beside what explains it.

    The line with the largest amount (``order_item_id``) is compared with the median
    quantity and price of all lines of its variant: a high ``quantity_ratio`` means a
    bulk purchase, a high ``price_ratio`` a wrong or special price, and a
    ``total_gap`` a total that the lines do not add up to.
    """
    fences = fence_values(exact_quantiles(orders, "total", [0.25, 0.75]))
    o = latest_orders(orders, ["total", "discount_amount"]).withColumnRenamed("id", "order_id")
    unusual = materialize(o.where(outside(F.col("total").cast("double"), fences)))
    lines = distinct_lines(items, ["product_variant_id", "quantity", "unit_price", "line_total"])
    line = F.struct("id", "product_variant_id", "quantity", "unit_price", "line_total")
    per_order = (
        lines.join(unusual, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("lines_total"), F.max_by(line, F.struct("line_total", -F.col("id"))).alias("main"))
    )
    reviewed = materialize(unusual.join(per_order, "order_id", "left").withColumn("product_variant_id", F.col("main.product_variant_id")))
    # A median keeps one count for each different value, so a variant on very many lines stays small.
    usual = lines.join(reviewed, "product_variant_id", "left_semi").groupBy("product_variant_id")
    usual = usual.agg(F.median("quantity").alias("usual_quantity"), F.median("unit_price").alias("usual_price"))
    lines_total = F.coalesce("lines_total", F.lit(0)).cast("decimal(22,2)")

    def ratio(value: str, divisor: str) -> Column:
        return F.try_divide(F.col(value).cast("double"), F.col(divisor).cast("double"))

    return reviewed.join(usual, "product_variant_id", "left").select(
        "order_id",
        "total",
        lines_total.alias("lines_total"),
        (F.col("total") - (lines_total - F.col("discount_amount"))).cast("decimal(23,2)").alias("total_gap"),
        F.col("main.id").alias("order_item_id"),
        ratio("main.line_total", "lines_total").alias("line_share"),
        ratio("main.quantity", "usual_quantity").alias("quantity_ratio"),
        ratio("main.unit_price", "usual_price").alias("price_ratio"),
    )


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's total against its approved payments."""
    o = latest_orders(orders, ["status", "total"]).withColumnRenamed("id", "order_id")
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(F.col("status") == "approved", F.col("amount"))).alias("approved"),
    )
    return o.join(per_order, "order_id", "left").select(
        "order_id",
        "status",
        "total",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("approved", F.lit(0)).cast("decimal(22,2)").alias("approved_amount"),
        (F.col("total") - F.coalesce("approved", F.lit(0))).cast("decimal(23,2)").alias("open_amount"),
    )


# ---------------------------------------------------------------- jobs

# As-of time of the registered jobs: the end of the forecast's training year.
DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)


def order_totals_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals_summary(Tables(spark, data_dir).store_orders)


def order_total_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_total_outliers(Tables(spark, data_dir).store_orders)


def approx_order_total_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_total_outliers(Tables(spark, data_dir).store_orders)


def column_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return column_null_profile({name: t[name] for name in ERP_TABLES})


def order_total_sign_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_total_sign_profile(Tables(spark, data_dir).store_orders)


def future_dated_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return future_dated_orders(Tables(spark, data_dir).store_orders, DEFAULT_AS_OF)


def order_date_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_date_consistency(Tables(spark, data_dir).store_orders)


def duplicate_product_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_product_names(Tables(spark, data_dir).products)


def salesperson_coverage_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salesperson_coverage_by_channel(Tables(spark, data_dir).store_orders)


def orders_quality_diagnosis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "orders_quality_diagnosis", data_dir)
    return orders_quality_diagnosis(Tables(spark, data_dir).store_orders, DEFAULT_AS_OF, output_dir=out)


def approx_monthly_distinct_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_distinct_buyers(Tables(spark, data_dir).store_orders)


def order_item_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_item_reconciliation(t.store_orders, t.order_items)


def outlier_order_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return outlier_order_review(t.store_orders, t.order_items)


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_payment_reconciliation(t.store_orders, t.payments)


# ---------------------------------------------------------------- plain SQL statements of the same results

ORDER_TOTALS_SUMMARY_SQL = """
SELECT count(*) AS rows, min(created_at) AS first_created, max(created_at) AS last_created,
       min(total) AS min_total, max(total) AS max_total, CAST(sum(total) AS DOUBLE) / count(*) AS mean_total
FROM store_orders
"""

ORDER_TOTAL_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(CAST(total AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total AS DOUBLE), 0.75) AS q3
           FROM store_orders),
f AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT count(*) AS rows, any_value(q1) AS q1, any_value(q3) AS q3, any_value(iqr) AS iqr,
       any_value(lo) AS lower_fence, any_value(hi) AS upper_fence,
       count(*) FILTER (WHERE CAST(total AS DOUBLE) < lo OR CAST(total AS DOUBLE) > hi) AS outliers,
       CAST(count(*) FILTER (WHERE CAST(total AS DOUBLE) < lo OR CAST(total AS DOUBLE) > hi) AS DOUBLE) / count(*)
           AS share
FROM store_orders, f
"""

ORDER_TOTAL_SIGN_PROFILE_SQL = """
SELECT c AS column_name, count(*) AS rows, count(*) FILTER (WHERE v = 0) AS zero_values,
       count(*) FILTER (WHERE v < 0) AS negative_values, count(*) FILTER (WHERE v IS NULL) AS null_values
FROM (SELECT 'subtotal' AS c, subtotal AS v FROM store_orders
      UNION ALL SELECT 'discount_amount', discount_amount FROM store_orders
      UNION ALL SELECT 'total', total FROM store_orders)
GROUP BY c
"""

FUTURE_DATED_ORDERS_SQL = """
SELECT TIMESTAMP '2025-12-31 23:59:59' AS as_of, count(*) AS rows,
       count(*) FILTER (WHERE created_at > TIMESTAMP '2025-12-31 23:59:59') AS future_rows,
       count(DISTINCT id) FILTER (WHERE created_at > TIMESTAMP '2025-12-31 23:59:59') AS future_ids,
       max(created_at) AS last_created
FROM store_orders
"""

ORDER_DATE_CONSISTENCY_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE placed_at > created_at) AS placed_after_created,
       count(*) FILTER (WHERE created_at <> placed_at) AS created_differs,
       count(*) FILTER (WHERE created_at > placed_at + INTERVAL 24 HOUR) AS entered_late,
       max(date_diff('second', placed_at, created_at)) AS max_entry_lag_seconds
FROM store_orders
"""

DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT name, count(DISTINCT id) AS id_count, list_sort(list(DISTINCT id)) AS product_ids
FROM products WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2
"""

SALESPERSON_COVERAGE_BY_CHANNEL_SQL = f"""
WITH {LATEST_ORDERS}
SELECT channel, count(*) AS orders, count(*) FILTER (WHERE salesperson_id IS NULL) AS without_salesperson,
       CAST(count(*) FILTER (WHERE salesperson_id IS NULL) AS DOUBLE) / count(*) AS null_rate
FROM o GROUP BY channel
"""

ORDERS_QUALITY_DIAGNOSIS_SQL = """
WITH q AS (SELECT quantile_cont(CAST(total AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total AS DOUBLE), 0.75) AS q3
           FROM store_orders),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT count(*) AS rows, count(DISTINCT id) AS distinct_ids, count(*) - count(DISTINCT id) AS repeated_id_rows,
       min(created_at) AS first_created, max(created_at) AS last_created, min(total) AS min_total,
       max(total) AS max_total, CAST(sum(total) AS DOUBLE) / count(*) AS mean_total,
       count(*) FILTER (WHERE salesperson_id IS NULL) AS null_salesperson,
       count(*) FILTER (WHERE total = 0) AS zero_totals, count(*) FILTER (WHERE total < 0) AS negative_totals,
       count(*) FILTER (WHERE CAST(total AS DOUBLE) < lo OR CAST(total AS DOUBLE) > hi) AS outliers,
       count(*) FILTER (WHERE created_at > TIMESTAMP '2025-12-31 23:59:59') AS future_rows,
       count(*) FILTER (WHERE created_at <> placed_at) AS created_differs
FROM store_orders, f
"""

ORDER_ITEM_RECONCILIATION_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
pl AS (SELECT order_id, sum(line_total) AS lines_total, count(*) AS line_count FROM l GROUP BY order_id),
j AS (SELECT o.id AS order_id, coalesce(pl.line_count, 0) AS line_count, o.subtotal,
             CAST(coalesce(pl.lines_total, 0) AS DECIMAL(22,2)) AS lines_total, o.discount_amount, o.total
      FROM o LEFT JOIN pl ON pl.order_id = o.id)
SELECT order_id, line_count, subtotal, lines_total, discount_amount, total,
       CAST(subtotal - lines_total AS DECIMAL(23,2)) AS subtotal_gap,
       CAST(total - (subtotal - discount_amount) AS DECIMAL(14,2)) AS total_gap
FROM j WHERE subtotal <> lines_total OR total <> subtotal - discount_amount
"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH {LATEST_ORDERS},
p AS (SELECT order_id, count(*) AS payments, sum(amount) FILTER (WHERE status = 'approved') AS approved
      FROM payments GROUP BY order_id)
SELECT o.id AS order_id, o.status, o.total, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.approved, 0) AS DECIMAL(22,2)) AS approved_amount,
       CAST(o.total - coalesce(p.approved, 0) AS DECIMAL(23,2)) AS open_amount
FROM o LEFT JOIN p ON p.order_id = o.id
"""


def column_null_profile_sql(table_columns: dict[str, list[str]]) -> str:
    """SQL of the null profile for the given tables and columns."""
    parts = []
    for table, cols in table_columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS DOUBLE) / count(*) AS null_rate FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# Columns of the typed ERP tables, in stored order.
ERP_COLUMNS = {
    "categories": ["id", "name", "slug", "parent_category_id", "is_active", "created_at", "updated_at"],
    "products": [
        "id", "name", "description", "brand_id", "category_id", "ncm_code", "unit_of_measure", "is_active",
        "created_at", "updated_at",
    ],
    "product_variants": [
        "id", "product_id", "sku", "barcode_ean", "sale_price", "cost_price", "weight_kg", "icms_rate", "ipi_rate",
        "is_active", "created_at", "updated_at",
    ],
    "customers": [
        "id", "person_type", "legal_name", "trade_name", "tax_id", "state_registration", "email", "phone",
        "is_active", "created_at", "updated_at",
    ],
    "store_orders": [
        "id", "order_number", "channel", "customer_id", "salesperson_id", "location_id", "status", "subtotal",
        "discount_amount", "total", "placed_at", "created_at", "updated_at",
    ],
    "order_items": [
        "id", "order_id", "product_variant_id", "quantity", "unit_price", "icms_rate", "ipi_rate", "line_total",
    ],
    "payments": [
        "id", "order_id", "method", "installments", "amount", "status", "paid_at", "created_at", "updated_at",
    ],
    "return_requests": [
        "id", "return_number", "order_id", "customer_id", "received_at_location_id", "status", "reason",
        "total_refund_amount", "created_at", "updated_at",
    ],
    "return_items": [
        "id", "return_id", "order_item_id", "quantity", "action", "exchange_variant_id", "unit_refund_amount",
    ],
}

COLUMN_NULL_PROFILE_SQL = column_null_profile_sql(ERP_COLUMNS)

OUTLIER_ORDER_REVIEW_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
q AS (SELECT quantile_cont(CAST(total AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total AS DOUBLE), 0.75) AS q3
      FROM store_orders),
x AS (SELECT o.* FROM o, q WHERE CAST(total AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(total AS DOUBLE) > q3 + 1.5 * (q3 - q1)),
s AS (SELECT order_id, sum(line_total) AS lines_total FROM l GROUP BY order_id),
main AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_total DESC, id) = 1),
m AS (SELECT product_variant_id, median(CAST(quantity AS DOUBLE)) AS quantity, median(CAST(unit_price AS DOUBLE)) AS price
      FROM l GROUP BY product_variant_id)
SELECT x.id AS order_id, x.total, coalesce(s.lines_total, 0) AS lines_total,
       x.total - (coalesce(s.lines_total, 0) - x.discount_amount) AS total_gap, main.id AS order_item_id,
       CAST(main.line_total AS DOUBLE) / nullif(CAST(s.lines_total AS DOUBLE), 0) AS line_share,
       CAST(main.quantity AS DOUBLE) / nullif(m.quantity, 0) AS quantity_ratio,
       CAST(main.unit_price AS DOUBLE) / nullif(m.price, 0) AS price_ratio
FROM x LEFT JOIN s ON s.order_id = x.id LEFT JOIN main ON main.order_id = x.id
LEFT JOIN m ON m.product_variant_id = main.product_variant_id
"""
