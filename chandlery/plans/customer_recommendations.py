"""Products for each customer, and how well they would have been chosen.

A product a customer has not bought scores the sum of its buyer cosines with
everything they have bought. The backtest recommends from the orders before a
day and looks at what the customers bought for the first time afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.operators.orders import order_lines, with_variant_product
from chandlery.operators.similarity import item_cosine, recommended_items
from chandlery.plans.recommend import customer_product_interactions
from chandlery.plans.sql_common import DISTINCT_LINES, LATEST_ORDERS
from chandlery.session import materialize
from chandlery.sources.tables import Tables

TOP = 5
CUTOFF = dt.date(2026, 1, 1)


def customer_recommendations(pairs: DataFrame, products: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` products for every customer of ``pairs``: ``customer_id``,
    ``rank``, ``product_id``, ``product_name`` and ``score``."""
    found = recommended_items(pairs, materialize(item_cosine(pairs)), top)
    names = products.select(F.col("id").alias("item"), F.col("name").alias("product_name"))
    return found.join(names, "item", "left").select(
        F.col("user").alias("customer_id"), "rank", F.col("item").alias("product_id"), "product_name", "score"
    )


def recommendation_backtest(
    orders: DataFrame, items: DataFrame, variants: DataFrame, cutoff: dt.date = CUTOFF, top: int = TOP
) -> DataFrame:
    """How many customers later bought a recommended product, beside those who
    bought one of the most popular products they lacked.

    Only orders before ``cutoff`` are learned from. Tested are the customers of that
    time who bought something new from then on. Returns one row: ``customers``,
    ``hits``, ``hit_rate``, ``baseline_hits`` and ``baseline_rate``.
    """
    lines = with_variant_product(order_lines(orders, items, ["customer_id", "placed_at"], ["product_variant_id"]), variants)
    key, earlier = ["customer_id", "product_id"], F.col("placed_at") < F.lit(cutoff)
    bought = materialize(lines.groupBy(*key).agg(F.bool_or(earlier).alias("before"), F.bool_or(~earlier).alias("after")))
    history = bought.where("before").select(*key)
    new = bought.where("not before").join(history.select("customer_id"), "customer_id", "left_semi").select(*key)
    tested = new.select("customer_id").distinct()

    own = history.join(tested, "customer_id", "left_semi")
    found = recommended_items(own, materialize(item_cosine(history)), top)
    hits = found.select(F.col("user").alias("customer_id"), F.col("item").alias("product_id"))

    # A customer lacks `top` of the first `top` + n products if they have n.
    baskets = own.groupBy("customer_id").agg(F.collect_set("product_id").alias("own"))
    most = baskets.agg(F.coalesce(F.max(F.size("own")), F.lit(0))).first()[0]
    popular = history.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(most + top).collect()
    ids = F.lit([r["product_id"] for r in popular]).cast("array<long>")
    lacking = F.slice(F.array_except(F.slice(ids, F.lit(1), F.size("own") + top), "own"), 1, top)
    baseline = baskets.select("customer_id", F.explode(lacking).alias("product_id"))

    counts = [
        shown.join(new, key, "left_semi").agg(F.count_distinct("customer_id").alias(name))
        for shown, name in ((hits, "hits"), (baseline, "baseline_hits"))
    ]
    row = tested.agg(F.count(F.lit(1)).alias("customers")).join(counts[0]).join(counts[1])
    return row.select(
        "customers",
        "hits",
        F.try_divide("hits", "customers").alias("hit_rate"),
        "baseline_hits",
        F.try_divide("baseline_hits", "customers").alias("baseline_rate"),
    )


def customer_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    pairs = materialize(customer_product_interactions(t.store_orders, t.order_items, t.product_variants))
    return customer_recommendations(pairs, t.products)


def recommendation_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recommendation_backtest(t.store_orders, t.order_items, t.product_variants)


# Recommendations from the purchases `h`, as table `ranked`.
_RANKED = """
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
c AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) / sqrt(any_value(p.n) * any_value(q.n)) AS cosine
    FROM h x JOIN h y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
    JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id GROUP BY 1, 2
),
s AS (
    SELECT h.customer_id, c.b AS product_id, sum(c.cosine) AS score FROM h JOIN c ON c.a = h.product_id
    WHERE (h.customer_id, c.b) NOT IN (SELECT customer_id, product_id FROM h) GROUP BY 1, 2
),
ranked AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rank,
        product_id, score
    FROM s QUALIFY rank <= 5
)"""

CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
h AS (
    SELECT DISTINCT o.customer_id, v.product_id FROM l JOIN o ON o.id = l.order_id
    JOIN product_variants v ON v.id = l.product_variant_id
), {_RANKED}
SELECT r.customer_id, r.rank, r.product_id, p.name AS product_name, r.score
FROM ranked r LEFT JOIN products p ON p.id = r.product_id
"""

RECOMMENDATION_BACKTEST_SQL = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
b AS (
    SELECT o.customer_id, v.product_id, min(o.placed_at) AS first_at FROM l JOIN o ON o.id = l.order_id
    JOIN product_variants v ON v.id = l.product_variant_id GROUP BY 1, 2
),
h AS (SELECT customer_id, product_id FROM b WHERE first_at < DATE '2026-01-01'),
w AS (
    SELECT customer_id, product_id FROM b
    WHERE first_at >= DATE '2026-01-01' AND customer_id IN (SELECT customer_id FROM h)
), {_RANKED},
popular AS (
    SELECT t.customer_id, n.product_id FROM (SELECT DISTINCT customer_id FROM w) t CROSS JOIN n
    WHERE (t.customer_id, n.product_id) NOT IN (SELECT customer_id, product_id FROM h)
    QUALIFY row_number() OVER (PARTITION BY t.customer_id ORDER BY n.n DESC, n.product_id) <= 5
),
f AS (
    SELECT (SELECT count(DISTINCT customer_id) FROM w) AS customers,
        (SELECT count(DISTINCT customer_id) FROM w SEMI JOIN ranked USING (customer_id, product_id)) AS hits,
        (SELECT count(DISTINCT customer_id) FROM w SEMI JOIN popular USING (customer_id, product_id)) AS baseline_hits
)
SELECT customers, hits, hits / nullif(customers, 0) AS hit_rate, baseline_hits,
    baseline_hits / nullif(customers, 0) AS baseline_rate
FROM f
"""
