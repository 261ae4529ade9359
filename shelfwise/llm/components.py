"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smaller of itself and its smallest neighbour ``b``."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    low = _nearest(down)
    others = down.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``(id, component)``.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; loops,
    repeats and either direction are fine, links with a null are ignored.  A
    component is named by its smallest node.  An empty table gives an empty
    result.  Each round rewires the links towards the smallest nodes, which
    takes a number of rounds that grows with the logarithm of the longest
    chain; nothing but a count and a checksum leaves the executors.
    """
    links = stored(links.select("a", "b").filter("a != b"), "components")
    state = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = tuple(row)
