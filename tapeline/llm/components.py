"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.storage import Workspace


def connected_components(edges: DataFrame, work: Workspace, label: str) -> DataFrame:
    """The smallest node reachable from each node: ``(id, root)``, for nodes with an edge.

    ``edges`` has columns ``a`` and ``b``. Alternates large-star and small-star
    steps until the edge set stops changing; each step is a shuffle on the node
    and shortens paths at least by half on chains. Each step's edges are written
    to ``work``, so lineage stays short. Edges from a node to itself, repeated
    edges and edges with a NULL end are ignored.
    """
    pairs = edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    current = work.keep(pairs, f"{label}_0")
    step, before = 0, None
    while True:
        # Large star: neighbours above a node hang on the smallest node it knows.
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .selectExpr("b a", "least(a, m) b"))
        # Small star: a node and its smaller neighbours hang on the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").selectExpr("IF(b = m, a, b) a", "m b").distinct())
        step += 1
        following = work.keep(small, f"{label}_{step}")
        state = following.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        work.drop(f"{label}_{step - 1}")
        current = following
        if state == before:
            return current.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct())
        before = state
