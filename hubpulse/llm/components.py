"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hubpulse.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is its component's smallest node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to the smallest node it knows, then its smaller ones.  That
    takes a number of rounds near the logarithm of the longest chain.  Minima
    combine before each shuffle, and each round's edges go to the shared
    checkpoint folder, so neither lineage nor any single group grows.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = links.where("node != root").distinct().checkpoint()
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        links = smaller.unionByName(least.withColumnRenamed("least", "root")).distinct().checkpoint()
        before, now = now, _state(links)
    roots = links.select(F.col("root").alias("node"), "root").distinct()
    return links.unionByName(roots)
