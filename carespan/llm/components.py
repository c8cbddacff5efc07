"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.llm.scratch import written


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on the least of them.

    With ``both_ways`` the larger neighbours move, else the smaller ones and
    the node itself.  The least neighbour is found by an aggregate that is
    combined before the shuffle, so a hub is never gathered in one task.
    """
    near = edges.select(F.col("node").alias("hub"), F.col("parent").alias("other"))
    if both_ways:
        near = near.unionAll(edges.select(F.col("parent").alias("hub"), F.col("node").alias("other")))
    least = near.groupBy("hub").agg(F.min("other").alias("least"))
    least = least.select("hub", F.least("hub", "least").alias("least"))
    joined = near.join(least, "hub")
    if both_ways:
        moved = joined.where("other > hub").select(F.col("other").alias("node"), F.col("least").alias("parent"))
    else:
        moved = (joined.select(F.col("other").alias("node"), F.col("least").alias("parent"))
                 .unionAll(least.select(F.col("hub").alias("node"), F.col("least").alias("parent"))))
    return moved.where("node <> parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (``a, b``) is connected with.

    Returns ``node, component`` for every node with an edge to another node.
    Null ends and loops are left out.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
             .distinct())
    before = None
    while True:
        edges = written(_towards_least(_towards_least(edges, True), False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return (edges.select("node", F.col("parent").alias("component"))
            .unionAll(roots.select("node", F.col("node").alias("component"))))
