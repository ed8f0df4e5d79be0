"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its smallest node.

    Alternates two steps that keep the graph's components: every node hands
    its larger neighbours, then its smaller ones and itself, to the smallest
    neighbour.  The edges become stars around the components' smallest nodes
    after a number of rounds that grows with the logarithm of the graph.
    Each round is checkpointed, so a lost executor costs one round.
    """
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        # Here every edge points from its larger end to its smaller one.
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = checkpointed(smaller.where("a != b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
