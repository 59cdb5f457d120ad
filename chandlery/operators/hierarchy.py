"""Roots of a parent-pointer hierarchy (the category tree) by pointer doubling.

Each node points to its parent; a node whose parent is null or missing points
to itself, so roots are fixed points. After k doubling rounds every node
knows its 2^k-th ancestor and the smallest id on the path of that length.
Once 2^k exceeds the node count, the ancestor of any node lies on a cycle (a
root is a cycle of one), and the smallest id on the path starting there is the
smallest id of that cycle. That id is the node's root. The number of joins is
logarithmic in the number of nodes, with no driver-side loop over rows.
The tree is a catalog table; rounds checkpoint to the shared checkpoint
folder, so a lost executor recomputes one round, not the chain.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.session import materialize


def hierarchy_roots(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_category_id") -> DataFrame:
    """Map every node to its root: ``(node_id, root_id)``.

    A chain ends at a node whose parent is null or not a node. A cycle's root
    is its smallest id, and nodes hanging under a cycle share that root.
    """
    base = nodes.select(F.col(id_col).alias("node_id"), F.col(parent_col).alias("parent_id")).dropDuplicates(
        ["node_id"]
    )
    known = base.select(F.col("node_id").alias("parent_id"), F.lit(True).alias("_known"))
    step = (
        base.join(known, "parent_id", "left")
        .select(
            "node_id",
            F.when(F.col("_known"), F.col("parent_id")).otherwise(F.col("node_id")).alias("anc"),
        )
        .withColumn("low", F.least("node_id", "anc"))
    )
    size = base.count()
    rounds = max(1, math.ceil(math.log2(max(size, 1))) + 1)
    for _ in range(rounds):
        nxt = step.select(F.col("node_id").alias("anc"), F.col("anc").alias("anc2"), F.col("low").alias("low2"))
        step = step.join(nxt, "anc", "inner").select(
            "node_id", F.col("anc2").alias("anc"), F.least("low", "low2").alias("low")
        )
        # Each round joins the previous result with itself; a reliable
        # checkpoint keeps the plan from doubling in size every round.
        step = materialize(step)
    lows = step.select(F.col("node_id").alias("anc"), F.col("low").alias("root_id"))
    return step.select("node_id", "anc").join(lows, "anc", "inner").select("node_id", "root_id")
