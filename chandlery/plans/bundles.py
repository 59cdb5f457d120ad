"""Products that are often bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.operators.orders import order_lines, with_variant_product
from chandlery.session import materialize
from chandlery.sources.tables import Tables


def frequent_product_bundles(
    orders: DataFrame, items: DataFrame, variants: DataFrame, min_share: float = 0.001, min_orders: int = 10
) -> DataFrame:
    """Every set of two or more products that occur together in at least
    ``min_orders`` orders and in ``min_share`` of all orders with products.

    Returns ``products`` (ascending ids), ``orders``, ``share`` and ``lift``, the share
    divided by what it would be if the products were bought independently.
    """
    lines = with_variant_product(order_lines(orders, items, [], ["product_variant_id"]), variants)
    baskets = materialize(lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).select("items"))
    total = baskets.count()
    # The share as written, not as the nearest binary fraction.
    needed = max(min_orders, 1, math.ceil(Fraction(str(min_share)) * total))
    # Half an order less, so that rounding in the support cannot exclude a set at the threshold.
    support = min(1.0, (needed - 0.5) / max(total, 1))
    sets = materialize(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets)
    sets = sets.where(F.col("freq") >= needed).withColumn("products", F.array_sort("items"))
    share = F.col("freq") / F.lit(total)
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), share.alias("own"))
    bundles = sets.where(F.size("items") > 1).select("products", F.col("freq").alias("orders"), share.alias("share"))
    expected = (
        bundles.select("products", F.explode("products").alias("product"))
        .join(single, "product")
        .groupBy("products")
        .agg(F.reduce(F.collect_list("own"), F.lit(1.0), lambda a, b: a * b).alias("expected"))
    )
    return bundles.join(expected, "products").select("products", "orders", "share", (F.col("share") / F.col("expected")).alias("lift"))


def frequent_product_bundles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return frequent_product_bundles(t.store_orders, t.order_items, t.product_variants)
