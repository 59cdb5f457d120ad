"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of ``links`` (long columns ``a`` and ``b``); links to itself and nulls are ignored.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number of
    rounds grows with the logarithm of the longest chain.
    """
    both = links.where("a != b").select("a", "b")
    edges = stored(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        sides = edges.union(edges.select("b", "a"))
        smallest = sides.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        outer = sides.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = (
            outer.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.m").alias("b"))
            .where("a != b")
            .distinct()
        )
        edges = stored(inner, "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
