"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.frames import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (columns ``a`` and ``b``, integers).

    Returns ``node`` and ``component`` for every node with a link to another. Every round hangs each node's
    larger, then its smaller neighbours onto the smallest one, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. A node with very many links costs one
    partial minimum per task, and its rows in the joins can be split. Rounds are checkpointed.
    """
    shared_folder(links.sparkSession)
    least, most = F.least("a", "b"), F.greatest("a", "b")
    edges = links.filter("a <> b").select(most.alias("node"), least.alias("root")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select("node", F.col("root").alias("component")).union(edges.select("root", "root").distinct())
        before = state
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.filter("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        hub = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(hub, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = small.union(hub.select("node", "least")).distinct().checkpoint()
