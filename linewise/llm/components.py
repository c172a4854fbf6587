"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.tables import save


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for each node of an edge.

    ``edges`` has columns ``u`` and ``v``. Every round hangs each node's neighbours
    on its smallest one, first the larger neighbours, then the smaller; the number
    of rounds grows with the logarithm of the longest path. Edges of a node with many
    neighbours are spread over tasks. Each round is written to the shared folder.
    """
    edges = save(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 2**40), F.sum(F.xxhash64("v", "u") % 2**40)).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u != v").distinct()
        # Now every edge leads to a smaller node; link all of a node's to the smallest.
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = save(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
    nodes = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return nodes.union(roots)
