"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.storage import saved


def _pull_to_smallest(pairs: DataFrame) -> DataFrame:
    """Add to every (node, near) pair the smallest of the node and all its near ones."""
    smallest = pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    # Joined from a table, not from the aggregation, so that Spark can split a node with very many neighbours.
    return pairs.join(saved(smallest, "smallest"), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (``a``, ``b``) with their component's
    smallest node: columns ``node`` and ``component``.

    Edges are redirected towards smaller nodes in alternating steps until every
    component is a star around its smallest node, which takes few steps even for long
    chains. Self-loops and repeated edges are harmless; without edges the result is empty.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    links, before = saved(links, "links"), None
    while True:
        both = links.union(links.select("near", "node"))
        large = _pull_to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = large.where("node != near").distinct()
        small = _pull_to_smallest(large)
        links = (small.select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .union(small.select("node", F.col("least").alias("near"))).where("node != near").distinct())
        links = saved(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select("node", F.col("near").alias("component")).union(links.select("near", "near").distinct())
