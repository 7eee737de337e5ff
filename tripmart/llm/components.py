"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that has a link.

    ``links`` has the columns ``a`` and ``b``. Each round, a node takes the
    smallest label among its neighbours and then the label of that label, so
    labels travel ever longer ways. Rounds are checkpointed; the driver only
    learns whether any label changed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    state = both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")).checkpoint()
    changed = True
    while changed:
        near = both.join(state, both.b == state.node).groupBy("a").agg(F.min("root").alias("near"))
        nearer = state.join(near, state.node == near.a, "left").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = nearer.select(F.col("node").alias("via"), F.col("root").alias("far"))
        state = nearer.join(jump, nearer.root == jump.via).select("node", "old", F.least("root", "far").alias("root")).checkpoint()
        changed = bool(state.where("old <> root").take(1))
        state = state.select("node", "root")
    return state
