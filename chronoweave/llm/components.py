"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoweave.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with a node that stands for its component.

    Each round points every node at the least node of its neighbourhood and
    contracts the graph along those pointers.  Even rounds order nodes by id,
    which settles stars at once; odd rounds order them by a hash, so that a
    long chain with sorted ids shrinks by a constant share as well.  Only
    tables of node ids take part, all of them distributed.

    Returns ``(id, component)`` for the nodes that have an edge to another
    node.  Rows with a null end and self-loops are ignored; an empty table
    gives an empty result.
    """
    one_way = edges.where(F.col("a") != F.col("b")).select("a", "b")
    graph = checkpointed(one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    pointers: list[DataFrame] = []
    while not graph.isEmpty():
        turn = len(pointers)
        rank = (lambda c: F.col(c)) if turn % 2 == 0 else (lambda c, t=turn: F.xxhash64(F.lit(t), F.col(c)))
        least = graph.groupBy("a").agg(F.min(F.struct(rank("b").alias("r"), F.col("b").alias("node"))).alias("m"))
        own = F.struct(rank("a").alias("r"), F.col("a").alias("node"))
        to = checkpointed(least.select("a", F.least(F.col("m"), own)["node"].alias("to")))
        pointers.append(to)
        left = to.select("a", F.col("to").alias("x"))
        right = to.select(F.col("a").alias("b"), F.col("to").alias("y"))
        graph = checkpointed(
            graph.join(left, "a").join(right, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
        )
    if not pointers:
        return graph.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = pointers[0].select(F.col("a").alias("id"), F.col("to").alias("component"))
    for to in pointers[1:]:
        step = to.select(F.col("a").alias("component"), F.col("to").alias("next"))
        found = found.join(step, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
    return checkpointed(found)
