"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node that each node of ``a, b`` can reach: ``node, component``.

    Alternates two steps until nothing changes: every node ties its larger neighbours to
    the smallest one it knows, then its smaller neighbours. Each step keeps components
    whole and a node's row count small, and the number of steps grows with the logarithm
    of the graph's size. Nodes without an edge to another node are left out.
    """
    stars = work.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = work.save(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct(), "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        stars = work.save(
            large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest).distinct(), "small-star")
        found = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            break
        state = found
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b"), F.col("b")).distinct())
