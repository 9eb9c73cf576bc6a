"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidrift.llm.storage import RunFolder


def connected_components(edges: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)``; nodes are longs, and only nodes with an edge
    to another node appear.  The graph is contracted: in each round every node
    merges into its neighbour of lowest pseudo-random rank, so that stars fall
    together at once and chains shrink by a constant factor.  All rounds work on
    stored tables; nothing but row counts reaches the driver.
    """
    def ordered(a, b):
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    current = folder.keep(edges.filter("a <> b").select(*ordered("a", "b")).distinct(), f"{name}-edges-0")
    merges = []
    while not current.isEmpty():
        level = len(merges)

        def rank(node, seed=level):
            return F.xxhash64(node, F.lit(seed))

        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", rank(F.col("b"))).alias("low"))
        merged = folder.keep(nearest.select(
            "node", F.when(rank(F.col("low")) < rank(F.col("node")), F.col("low"))
            .otherwise(F.col("node")).alias("into")), f"{name}-merge-{level}")
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("a_into"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("b_into"))
        moved = (current.join(left, "a").join(right, "b").filter("a_into <> b_into")
                 .select(*ordered("a_into", "b_into")).distinct())
        current = folder.keep(moved, f"{name}-edges-{level + 1}")
        merges.append(merged)
    if not merges:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = merges.pop().withColumnRenamed("into", "root")
    while merges:
        above = roots.select(F.col("node").alias("into"), "root")
        level = len(merges) - 1
        roots = folder.keep(merges.pop().join(above, "into", "left")
                            .select("node", F.coalesce("root", "into").alias("root")), f"{name}-roots-{level}")
    smallest = folder.keep(roots.groupBy("root").agg(F.min("node").alias("component")), f"{name}-smallest")
    return folder.keep(roots.join(smallest, "root").select("node", "component"), f"{name}-labels")
