"""Connected components of large, skewed link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.session import reliable_checkpoint


def _stars(links: DataFrame, towards_smaller: bool) -> DataFrame:
    """Re-link each node's neighbours on one side of it to the smallest node around it."""
    both = links if towards_smaller else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = both.join(least, "a")
    if towards_smaller:
        # the node itself moves under the smallest neighbour as well
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the component's smallest node.

    ``links`` has columns a and b of one orderable type. Alternating star
    steps shorten all paths at once, so the number of rounds grows with the
    logarithm of the longest path. No task gathers a node's neighbours: each
    step is an aggregate and a join, which adaptive execution can split.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = reliable_checkpoint(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = reliable_checkpoint(_stars(_stars(links, False), True))
