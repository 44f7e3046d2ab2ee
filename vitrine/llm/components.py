"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns ``a``, ``b``, of one type).

    ``component`` is one of the component's nodes, the same for all of them.  Every round maps a
    node to the first of its neighbours and itself, then drops the edges that became loops, so the
    graph shrinks by a constant factor; from the second round on, "first" follows a fresh hash
    order, which keeps long chains short.  Tables are cut off with ``checkpoint`` each round, and
    both sides of the joins are stored tables, so adaptive execution can split a node with very
    many edges.  An empty edge table gives an empty result.
    """
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = None
    step = 0
    while labels is None or not edges.isEmpty():

        def order(node: str, step: int = step):
            key = F.xxhash64(F.col(node), F.lit(step)) if step else F.lit(0)
            return F.struct(key.alias("key"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        first = (
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("near"))
            .select("node", F.least("near", order("node")).getField("node").alias("first"))
            .checkpoint()
        )
        if labels is None:
            labels = first.select("node", F.col("first").alias("component"))
        else:
            moved = first.select(F.col("node").alias("component"), "first")
            labels = (
                labels.join(moved, "component", "left")
                .select("node", F.coalesce("first", "component").alias("component"))
                .checkpoint()
            )
        edges = (
            edges.join(first.select(F.col("node").alias("a"), F.col("first").alias("x")), "a")
            .join(first.select(F.col("node").alias("b"), F.col("first").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        step += 1
    return labels
