"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.sinks.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)``: every node of ``links(a, b)`` that is not its component's smallest, with
    that smallest node.

    Each pass points all larger neighbours of a node, then all smaller ones, at its smallest
    neighbour. The table never outgrows the links, and the passes needed grow with the logarithm of
    the longest chain. Null ends, self-links and repeated links have no effect.
    """
    edges = staged(_ordered(links.select("a", "b")), "links")
    seen = None
    while True:
        # Larger neighbours move to the node's smallest neighbour (or to the node itself).
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _ordered(edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
                         .select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Smaller neighbours move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        edges = staged(_ordered(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                               .union(small.select("a", F.col("m").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
