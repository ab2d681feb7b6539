"""Trees and chains given by links, followed in leaps that double.

Every node first knows the node one link away, then two, four and so on, so a
chain of ten thousand nodes is walked in fourteen rounds.  A round joins narrow
rows of numbers and writes the result; no tree is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoweave.session import written


def tree_positions(nodes: DataFrame, node: str, parent: str, sizes: bool = True) -> DataFrame:
    """Depth, number of descendants and root of every node of a forest.

    ``nodes`` has one row per node; ``parent`` is NULL for roots.  Returns
    ``node, depth, n_descendants, root``, all but the node NULL in a cycle and
    below one.  Nodes below a parent without a row are left out.  Without
    ``sizes`` the descendants are not counted.
    """
    up = F.col(parent)
    # up: the node 2^k links above, NULL once the root is passed; size: nodes less than 2^k links below.
    state = written(nodes.select(
        F.col(node).alias("node"), up.alias("up"), up.isNotNull().cast("int").alias("depth"), F.lit(1).cast("long").alias("size"),
        F.when(up.isNull(), F.col(node)).alias("root"),
    ), "tree_positions")
    before, moving = -1, state.filter("up IS NOT NULL").count()
    # In every round some node reaches its root, unless only cycles are left.
    while moving and moving != before:
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("root").alias("top"))
        if sizes:
            below = state.filter("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.sum("size").alias("below"))
            state = state.join(below, "node", "left").withColumn("size", F.col("size") + F.coalesce("below", F.lit(0))).drop("below")
        leapt = state.filter("up IS NOT NULL").join(above, "up").select(
            "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "size", F.col("top").alias("root")
        )
        state = written(state.filter("up IS NULL").unionByName(leapt), "tree_positions")
        before, moving = moving, state.filter("up IS NOT NULL").count()
    ends = F.col("up").isNull()
    return state.select(
        "node", F.when(ends, F.col("depth")).alias("depth"), F.when(ends & F.lit(sizes), F.col("size") - 1).alias("n_descendants"), F.when(ends, F.col("root")).alias("root")
    )


def chain_members(links: DataFrame, heads: DataFrame, node: str, following: str) -> DataFrame:
    """All nodes that can be reached from the ``heads`` by following ``links``.

    Links lead to at most one node and never back to an earlier one, and chains
    of different heads do not meet.  Returns one column, ``node``.
    """
    found = written(heads.select(F.col(node).alias("node")), "chain_members")
    leaps = written(links.select(F.col(node).alias("node"), F.col(following).alias("next")).filter("next IS NOT NULL"), "chain_members")
    while True:
        new = written(found.join(leaps, "node").select(F.col("next").alias("node")), "chain_members")
        if new.isEmpty():
            return found
        found = found.unionByName(new)
        after = leaps.select(F.col("node").alias("next"), F.col("next").alias("after"))
        leaps = written(leaps.join(after, "next").select("node", F.col("after").alias("next")), "chain_members")
