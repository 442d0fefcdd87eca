"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import cut_lineage


def _hang_on_lowest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of every node to the lowest of them (or to the node itself)."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.withColumn("low", F.least("a", "low"))
    hung = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"), F.col("a").alias("at"))
    if larger_only:
        hung = hung.where("a > at").select("a", "b")
    else:
        hung = hung.select("a", "b").union(lowest.select("a", F.col("low").alias("b")))
    return hung.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's lowest node, for every node with an edge.

    ``edges`` has two columns of one orderable type; rows with a NULL or a loop say nothing.
    Alternates between hanging larger neighbours and smaller neighbours on the lowest one
    until every component is a star.  The number of passes grows with the logarithm of the
    number of nodes.  Each pass is checkpointed; only a count and a hash reach the driver.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang_on_lowest(both, larger_only=True)
        links = cut_lineage(_hang_on_lowest(large, larger_only=False))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
