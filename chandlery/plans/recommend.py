"""Item-based recommendation: which products are bought by the same customers.

The purchase matrix is kept in long form, one row per (customer, product)
bought at least once, ignoring quantity, variant and repeat purchases.
Similarity is the cosine of binary purchase vectors. Products that share no
buyer with the anchor still rank (with cosine 0) after every product that
does, ordered by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.operators.orders import order_lines, with_variant_product
from chandlery.operators.similarity import approx_item_neighbours, item_cosine
from chandlery.plans.sql_common import DISTINCT_LINES, LATEST_ORDERS
from chandlery.session import job_folder, materialize
from chandlery.sources.tables import Tables


def customer_product_interactions(orders: DataFrame, items: DataFrame, variants: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) pairs over all orders and lines."""
    lines = order_lines(orders, items, ["customer_id"], ["product_variant_id"])
    return with_variant_product(lines, variants).select("customer_id", "product_id").distinct()


def interaction_density(pairs: DataFrame) -> DataFrame:
    """Shape and fill rate of the customer-by-product matrix over active
    customers and sold products."""
    return pairs.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("interactions"),
    ).withColumn(
        "density",
        F.try_divide(F.col("interactions").cast("double"), (F.col("customers") * F.col("products")).cast("double")),
    )


def item_cosine_similarity(pairs: DataFrame) -> DataFrame:
    """Cosine between every two products sharing at least one buyer."""
    return item_cosine(pairs).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("shared_buyers"),
        "cosine",
    )


class UnknownAnchor(ValueError):
    """No product has the anchor's name, or nobody bought the anchor."""


def resolve_anchor(products: DataFrame, product_name: str) -> int:
    """The lowest product id carrying ``product_name``; fails if there is none."""
    row = products.where(F.col("name") == product_name).agg(F.min("id").alias("id")).first()
    if row is None or row["id"] is None:
        raise UnknownAnchor(f"no product named {product_name!r}")
    return int(row["id"])


def similar_products_by_id(pairs: DataFrame, products: DataFrame, anchor_id: int, top: int = 5) -> DataFrame:
    """The ``top`` products most similar to one anchor, linear in the purchases.

    Only the anchor's buyers are joined back to the purchases, so the work is
    one pass over the pairs, never a pair product. Candidates are all other
    sold products; those sharing no buyer get cosine 0.
    """
    buyers = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    anchor_buyers = pairs.where(F.col("product_id") == anchor_id).select("customer_id")
    if anchor_buyers.limit(1).count() == 0:
        raise UnknownAnchor(f"product {anchor_id} has no buyer")
    n_anchor = buyers.where(F.col("product_id") == anchor_id).select("n").scalar()
    shared = pairs.join(anchor_buyers, "customer_id", "inner").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("shared")
    )
    scored = (
        buyers.where(F.col("product_id") != anchor_id)
        .join(shared, "product_id", "left")
        .select(
            "product_id",
            (F.coalesce("shared", F.lit(0)) / F.sqrt(F.col("n").cast("double") * n_anchor)).alias("cosine"),
        )
        .orderBy(F.col("cosine").desc(), F.col("product_id").asc())
        .limit(top)
    )
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    w = Window.orderBy(F.col("cosine").desc(), F.col("product_id").asc())
    return scored.join(names, "product_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.lit(anchor_id).cast("bigint").alias("anchor_id"),
        "product_id",
        "product_name",
        "cosine",
    )


def similar_products(pairs: DataFrame, products: DataFrame, product_name: str, top: int = 5) -> DataFrame:
    """The ``top`` neighbours of the lowest product id named ``product_name``."""
    return similar_products_by_id(pairs, products, resolve_anchor(products, product_name), top)


def similar_products_all_anchors(pairs: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` neighbours of every sold product, from the cosine pairs.

    Neighbours with a shared buyer are ranked per anchor with a window limited
    to ``top`` rows per anchor. When an anchor has fewer than ``top`` of them,
    the rest are the lowest-id sold products with cosine 0: those always lie
    among the ``top + 1`` lowest sold ids, a list of fixed size that is read as
    a scalar subquery, so no anchor is ever paired with the whole catalog.
    """
    cos = item_cosine(pairs).select(
        F.col("item_a").alias("anchor_id"), F.col("item_b").alias("product_id"), "cosine"
    )
    w = Window.partitionBy("anchor_id").orderBy(F.col("cosine").desc(), F.col("product_id").asc())
    positive = cos.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    per_anchor = positive.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id", "cosine"))).alias("pos")
    )
    sold = pairs.select("product_id").distinct()
    pool = sold.orderBy("product_id").limit(top + 1).agg(F.sort_array(F.collect_list("product_id"))).scalar()
    anchors = (
        sold.select(F.col("product_id").alias("anchor_id"))
        .join(per_anchor, "anchor_id", "left")
        .withColumn("pool", pool)
    )
    pos = F.coalesce(F.col("pos"), F.array().cast("array<struct<rank:int,product_id:bigint,cosine:double>>"))
    taken = F.transform(pos, lambda s: s["product_id"])
    fill_ids = F.filter(F.col("pool"), lambda x: (x != F.col("anchor_id")) & ~F.array_contains(taken, x))
    fill = F.transform(
        F.slice(fill_ids, 1, F.greatest(F.lit(top) - F.size(pos), F.lit(0))),
        lambda x, i: F.struct(
            (F.size(pos) + i + 1).cast("int").alias("rank"), x.alias("product_id"), F.lit(0.0).alias("cosine")
        ),
    )
    ranked = anchors.select("anchor_id", F.explode(F.concat(pos, fill)).alias("r")).select(
        "anchor_id", F.col("r.rank").alias("rank"), F.col("r.product_id").alias("product_id"), F.col("r.cosine").alias("cosine")
    )
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return ranked.join(names, "product_id", "left").select(
        "anchor_id", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "cosine"
    )


def similar_products_report(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    product_name: str,
    top: int = 5,
    output_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The recommendation study: matrix shape and density, and the anchor's
    most similar products. The purchase pairs are checkpointed once (to the
    shared checkpoint folder) and read by both results; with ``output_dir``
    both are written there as Parquet."""
    pairs = materialize(customer_product_interactions(orders, items, variants))
    ranked, density = similar_products(pairs, products, product_name, top), interaction_density(pairs)
    if output_dir:
        ranked = materialize(ranked)
        density.write.mode("overwrite").parquet(f"{output_dir}/interaction_density")
        ranked.write.mode("overwrite").parquet(f"{output_dir}/similar_products")
    return ranked, density


# ---------------------------------------------------------------- jobs

# Anchor of the single-product jobs: a best-selling name of the catalog.
DEFAULT_ANCHOR = "Kit Primeiros Socorros 137"


def _pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Tables]:
    t = Tables(spark, data_dir)
    return customer_product_interactions(t.store_orders, t.order_items, t.product_variants), t


def customer_product_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir)[0]


def interaction_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction_density(_pairs(spark, data_dir)[0])


def item_cosine_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, _t = _pairs(spark, data_dir)
    return item_cosine_similarity(materialize(pairs))


def similar_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, t = _pairs(spark, data_dir)
    return similar_products(materialize(pairs), t.products, DEFAULT_ANCHOR)


def similar_products_all_anchors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, t = _pairs(spark, data_dir)
    return similar_products_all_anchors(materialize(pairs), t.products)


def similar_products_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ranked, _density = similar_products_report(
        t.store_orders,
        t.order_items,
        t.product_variants,
        t.products,
        DEFAULT_ANCHOR,
        output_dir=job_folder(spark, "similar_products_report", data_dir),
    )
    return ranked


# ---------------------------------------------------------------- plain SQL statements of the same results

_PAIRS = f"""
WITH {LATEST_ORDERS}, {DISTINCT_LINES},
pairs AS (SELECT DISTINCT o.customer_id, v.product_id
          FROM l JOIN o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id),
buyers AS (SELECT product_id, count(*) AS n FROM pairs GROUP BY product_id)
"""

CUSTOMER_PRODUCT_INTERACTIONS_SQL = _PAIRS + "SELECT customer_id, product_id FROM pairs"

INTERACTION_DENSITY_SQL = _PAIRS + """
SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products, count(*) AS interactions,
       CAST(count(*) AS DOUBLE) / (count(DISTINCT customer_id) * count(DISTINCT product_id)) AS density
FROM pairs
"""

ITEM_COSINE_SIMILARITY_SQL = _PAIRS + """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / sqrt(CAST(na.n AS DOUBLE) * nb.n) AS cosine
FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
JOIN buyers na ON na.product_id = a.product_id JOIN buyers nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, na.n, nb.n
"""

_RANKED = """,
cos AS (SELECT a.product_id AS anchor_id, c.product_id,
               coalesce(s.shared, 0) / sqrt(CAST(a.n AS DOUBLE) * c.n) AS cosine
        FROM buyers a JOIN buyers c ON c.product_id <> a.product_id
        LEFT JOIN (SELECT x.product_id AS pa, y.product_id AS pb, count(*) AS shared
                   FROM pairs x JOIN pairs y ON x.customer_id = y.customer_id
                   GROUP BY 1, 2) s ON s.pa = a.product_id AND s.pb = c.product_id
        {anchor_filter}),
ranked AS (SELECT anchor_id, CAST(row_number() OVER (PARTITION BY anchor_id ORDER BY cosine DESC, product_id)
                                  AS INTEGER) AS rank, product_id, cosine FROM cos)
"""

_ANCHOR = "WHERE a.product_id = (SELECT min(id) FROM products WHERE name = 'Kit Primeiros Socorros 137')"

SIMILAR_PRODUCTS_SQL = (
    _PAIRS
    + _RANKED.format(anchor_filter=_ANCHOR)
    + """SELECT r.rank, r.anchor_id, r.product_id, p.name AS product_name, r.cosine
FROM ranked r JOIN products p ON p.id = r.product_id WHERE r.rank <= 5"""
)

SIMILAR_PRODUCTS_REPORT_SQL = SIMILAR_PRODUCTS_SQL

SIMILAR_PRODUCTS_ALL_ANCHORS_SQL = (
    _PAIRS
    + _RANKED.format(anchor_filter="")
    + """SELECT r.anchor_id, r.rank, r.product_id, p.name AS product_name, r.cosine
FROM ranked r JOIN products p ON p.id = r.product_id WHERE r.rank <= 5"""
)


def approx_item_similarity(pairs: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """Most similar products of every sold product from sampled candidates, for
    catalogs and customer bases too large for exact all-pairs cosine:
    ``anchor_id, rank, product_id, product_name, cosine``. ``pairs`` must be stored."""
    near = approx_item_neighbours(pairs, top=top)
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return near.select(
        F.col("item").alias("anchor_id"), "rank", F.col("other").alias("product_id"), F.col("score").alias("cosine")
    ).join(names, "product_id", "left").select("anchor_id", "rank", "product_id", "product_name", "cosine")


def approx_item_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, t = _pairs(spark, data_dir)
    return approx_item_similarity(materialize(pairs), t.products)
