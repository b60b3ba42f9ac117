"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the least node around each node: the greater ones (large) or the smaller ones and itself."""
    if large:
        near = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        linked = near.join(least, "u").where("v > u").select("v", "m")
    else:  # a > b in every edge, so b is a smaller neighbour of a
        near = edges.toDF("u", "v")
        least = near.groupBy("u").agg(F.min("v").alias("m"))
        linked = near.join(least, "u").select("v", "m").union(least.select("u", "m"))
    return linked.where("v != m").distinct().toDF("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) to rows (node, component), the component being the least node that can be reached.

    Each step is a grouped minimum and a join, so no task gathers a component. The steps end when they change nothing;
    their number grows with the logarithm of the longest path. Nodes without an edge to another node are left out.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, seen = stored(pairs.distinct(), "edges"), None
    mark = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    while (state := now.agg(*mark).first()) != seen:
        seen = state
        now = stored(_star(_star(now, large=True), large=False), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
