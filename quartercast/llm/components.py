"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked node: ``node``, ``component``.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, and rows with a NULL are left out. Nodes without
    an edge are absent from the result.

    Each pass gives the nodes a fresh random order, hooks every node to its first
    neighbour in that order and merges it into that one. About half of the linked
    nodes go in each pass, also in long chains. Both tables are checkpointed per
    pass, so a lost executor costs one pass at most.
    """
    links = edges.select("a", "b").where("a != b")
    links = materialize(links.union(links.select("b", "a")).distinct())
    found = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    turn = 0
    while not links.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("id"))
        hooks = (links.groupBy("a").agg(F.min(order("b")).alias("first"))
                 .select(F.col("a").alias("old"), F.least("first", order("a"))["id"].alias("new")))
        # Follow one more hook, so that chains shorten twice as fast.
        onward = hooks.select(F.col("old").alias("new"), F.col("new").alias("next"))
        hooks = materialize(hooks.join(onward, "new").select("old", F.col("next").alias("new")))
        found = materialize(found.join(hooks, found.root == hooks.old, "left")
                            .select("node", F.coalesce("new", "root").alias("root")))
        ends = hooks.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        links = materialize(links.join(hooks.withColumnRenamed("old", "a"), "a").join(ends, "b")
                            .select(F.col("new").alias("a"), F.col("new_b").alias("b"))
                            .where("a != b").distinct())
        turn += 1
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")
