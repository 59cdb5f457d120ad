"""The sales dashboard document: nine sections in one row, written as JSON.

Each section is a small, bounded result (a one-row KPI set, at most one entry
per month, weekday, category or ranked item) packed into one value on the
executors. The sections are combined as scalar subqueries into a single row,
so no section is collected to the driver and nothing is cross-joined.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.operators.orders import distinct_lines, latest_orders
from chandlery.plans.customers import customer_profit_top, loyal_customers
from chandlery.plans.forecast import DEFAULT_PRODUCT, product_demand_forecast
from chandlery.plans.recommend import DEFAULT_ANCHOR, UnknownAnchor, customer_product_interactions, similar_products
from chandlery.plans.sales import category_sales, monthly_revenue_by_channel, return_loss_by_product, sales_kpis
from chandlery.plans.weekday import weekday_sales
from chandlery.session import job_folder, materialize
from chandlery.sources.publish import write_json_document
from chandlery.sources.tables import Tables

# Weekday labels of the weekday section, Monday first.
WEEKDAY_LABELS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# What the sections read of an order line.
LINE_COLUMNS = ("product_variant_id", "quantity", "unit_price", "line_total")


def _field(name: str):
    return lambda x: x[name]


def _packed(df: DataFrame, order: str, fields: dict[str, str], descending: bool = False) -> Column:
    """One value holding ``df`` as parallel arrays (one per field), ordered by
    ``order``; read as a scalar subquery."""
    cols = [order, *[c for c in fields.values() if c != order]]
    arr = F.sort_array(F.collect_list(F.struct(*cols)), asc=not descending)
    packed = df.agg(arr.alias("a")).select(
        F.struct(*[F.transform("a", _field(c)).alias(k) for k, c in fields.items()]).alias("s")
    )
    return packed.scalar()


def dashboard_sections(
    t: Tables,
    orders: DataFrame,
    items: DataFrame,
    product_name: str = DEFAULT_PRODUCT,
    anchor_name: str = DEFAULT_ANCHOR,
) -> DataFrame:
    """The nine dashboard sections as columns of a single row, from the given
    orders and order lines and the other tables of ``t``."""
    variants, products = t.product_variants, t.products
    kpis = sales_kpis(orders, t.customers).select(F.struct("*").alias("s")).scalar()
    trend = _packed(
        monthly_revenue_by_channel(orders),
        "month",
        {"months": "month", "pos": "pos_revenue", "ecommerce": "ecommerce_revenue"},
    )
    wd = weekday_sales(orders).agg(F.collect_list(F.struct("iso_weekday", "mean_per_day", "zero_sale_days")).alias("a"))
    by_day = F.transform(
        F.sequence(F.lit(1), F.lit(7)),
        lambda d: F.struct(
            F.element_at(F.array(*[F.lit(w) for w in WEEKDAY_LABELS]), d).alias("day"),
            F.coalesce(F.aggregate("a", F.lit(None).cast("double"), lambda acc, x: F.when(x["iso_weekday"] == d, x["mean_per_day"]).otherwise(acc)), F.lit(0.0)).alias("mean"),
            F.coalesce(F.aggregate("a", F.lit(None).cast("bigint"), lambda acc, x: F.when(x["iso_weekday"] == d, x["zero_sale_days"]).otherwise(acc)), F.lit(0)).alias("zero_sale_days"),
        ),
    )
    weekdays = wd.select(
        F.struct(
            F.transform(by_day, lambda x: x["day"]).alias("days"),
            F.transform(by_day, lambda x: x["mean"]).alias("means"),
            F.transform(by_day, lambda x: x["zero_sale_days"]).alias("zero_sale_days"),
        )
    ).scalar()
    cats = category_sales(items, variants, products, t.categories)
    top_categories = cats.agg(
        F.array_sort(
            F.collect_list(F.struct("revenue", "category_name", "quantity")),
            lambda a, b: F.when(a["revenue"] > b["revenue"], -1)
            .when(a["revenue"] < b["revenue"], 1)
            .when(a["category_name"] < b["category_name"], -1)
            .when(a["category_name"] > b["category_name"], 1)
            .otherwise(0),
        ).alias("a")
    ).select(
        F.struct(
            F.transform("a", lambda x: x["category_name"]).alias("names"),
            F.transform("a", lambda x: x["revenue"]).alias("revenue"),
            F.transform("a", lambda x: x["quantity"]).alias("quantity"),
        )
    ).scalar()
    losses = _packed(
        return_loss_by_product(t.return_items, items, variants, products),
        "rank",
        {"products": "product_name", "losses": "loss"},
    )
    profit = _packed(
        customer_profit_top(orders, items, variants, t.customers),
        "rank",
        {"customer_ids": "customer_id", "names": "legal_name", "profit": "profit"},
    )
    loyal = _packed(
        loyal_customers(orders, items, variants, products),
        "rank",
        {"customer_ids": "customer_id", "average_ticket": "average_ticket", "revenue": "revenue", "diversity": "diversity"},
    )
    history, summary = product_demand_forecast(orders, items, variants, products, product_name)
    forecast_hist = history.agg(F.sort_array(F.collect_list(F.struct("month", "actual", "is_test", "forecast"))).alias("a"))
    forecast = forecast_hist.select(
        F.struct(
            F.lit(product_name).alias("product_name"),
            F.transform("a", lambda x: x["month"]).alias("history_months"),
            F.transform("a", lambda x: x["actual"]).alias("history_units"),
            F.transform(F.filter("a", lambda x: x["is_test"]), lambda x: x["month"]).alias("test_months"),
            F.transform(F.filter("a", lambda x: x["is_test"]), lambda x: F.round(x["forecast"], 2)).alias("forecasts"),
            F.transform(F.filter("a", lambda x: x["is_test"]), lambda x: x["actual"]).alias("actuals"),
        )
    ).scalar()
    score = summary.select(F.struct(F.round("mae", 2).alias("mae"), "forecast_sum").alias("s")).scalar()
    pairs = customer_product_interactions(orders, items, variants)
    try:
        neighbours = similar_products(pairs, products, anchor_name)
    except UnknownAnchor:
        # The other sections do not depend on the anchor; its list stays empty.
        neighbours = t.spark.createDataFrame([], "rank int, product_name string, cosine double")
    recommendation = neighbours.agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_name", "cosine"))).alias("a")
    ).select(
        F.struct(
            F.lit(anchor_name).alias("anchor"),
            F.transform("a", lambda x: x["product_name"]).alias("neighbours"),
            F.transform("a", lambda x: F.round(x["cosine"], 4)).alias("similarities"),
        )
    ).scalar()
    return t.spark.range(1).select(
        kpis.alias("kpis"),
        trend.alias("monthly_trend"),
        weekdays.alias("weekday_sales"),
        top_categories.alias("top_categories"),
        losses.alias("return_loss_by_product"),
        profit.alias("most_profitable_customers"),
        loyal.alias("loyal_customers"),
        F.struct(forecast.alias("series"), score.alias("score")).alias("demand_forecast"),
        recommendation.alias("recommendation"),
    )


def sales_dashboard_report(t: Tables, output_path: str | None = None, **names) -> DataFrame:
    """The dashboard document as one row; with ``output_path`` it is also
    written there as JSON (UTF-8, nulls kept).

    The latest version of every order and the distinct lines are computed once
    and kept, both partitioned by order id: the sections then find repeats and
    join lines to their order without shuffling either table again. Both are
    released when the document is complete.
    """
    orders = latest_orders(t.store_orders).persist(StorageLevel.MEMORY_AND_DISK)
    lines = distinct_lines(t.order_items, LINE_COLUMNS).repartition("order_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        doc = materialize(dashboard_sections(t, orders, lines, **names))
    finally:
        orders.unpersist()
        lines.unpersist()
    if output_path:
        write_json_document(doc.coalesce(1), output_path)
    return doc


def sales_dashboard_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "sales_dashboard_report", data_dir)
    return sales_dashboard_report(Tables(spark, data_dir), output_path=f"{out}/document")
