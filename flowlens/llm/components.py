"""Connected components of a graph given as edges between long keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flowlens.llm.tables import kept


def _starred(pairs: DataFrame) -> DataFrame:
    """(node, least neighbour or itself) joined to each of the node's pairs. The least ones are written first, so a node with very many pairs can be split."""
    least = kept(pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least")))
    return pairs.join(least, "node")


def connected(edges: DataFrame) -> DataFrame:
    """Least key reachable from each node: (node, root), for nodes with an edge to another.

    ``edges`` has the long columns a and b. Every round links each node's larger
    neighbours, then its smaller ones, to the least of them; the rounds end when
    nothing changes, after about the logarithm of the longest path. No step holds a
    node's neighbours in one row.
    """
    edges = kept(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _starred(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _starred(kept(large))
        edges = kept(small.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            small.select("node", "least")).where("node != other").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("root"))
        before = state
