"""Connected components of a graph of any size, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.session import materialize


def _least(edges: DataFrame) -> DataFrame:
    """``a, least``: each node's least neighbour, written out.

    Joined as a plain table, it leaves Spark free to split the rows of a node
    with very many neighbours over several tasks.
    """
    return materialize(edges.groupBy("a").agg(F.min("b").alias("least")), "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = both.where(F.col("b") > F.col("a"))
    return larger.join(_least(both), "a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them. Here ``b < a`` holds."""
    least = _least(edges)
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b``: the least node that it can reach.

    Nodes are numbers. Repeated edges and loops do no harm; nodes whose only
    edges are loops are left out. Each round is written to the shared checkpoint
    folder, so a lost executor costs at most that round, and the number of rounds
    grows with the logarithm of the longest path. No round holds a node's
    neighbours together: minima are combined before the shuffle.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges), "edges")), "edges")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
