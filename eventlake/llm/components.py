"""Connected components of links between documents, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``, ``b``; one node stands for each component.

    Each round every node moves to the neighbour, or stays itself, that comes
    first in a fresh random order.  Links then join fewer nodes, by a constant
    factor on any graph, so rounds grow with the logarithm of the largest
    component.  Neighbourhoods are only ever aggregated, never gathered.
    """
    links = staged(links.where("a != b").select("a", "b").distinct(), "links")
    labels, turn = None, 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        order = F.struct(F.xxhash64(F.lit(turn), "b").alias("rank"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64(F.lit(turn), "a").alias("rank"), F.col("a").alias("node"))
        moved = staged(both.groupBy("a").agg(F.min(order).alias("first")).select(
            F.col("a").alias("node"), F.least("first", own)["node"].alias("to")), "moved")
        if labels is None:
            labels = moved.select("node", F.col("to").alias("component"))
        else:
            step = moved.select(F.col("node").alias("component"), "to")
            labels = staged(labels.join(step, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")), "labels")
        ends = links.join(moved.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a").join(
            moved.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
        links = staged(ends.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"),
                                                         F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
