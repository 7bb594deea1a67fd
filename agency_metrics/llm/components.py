"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agency_metrics.session import checkpoint_root


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    With ``larger_only`` each node passes on its larger neighbours, else its
    smaller ones; alternating the two ends in one star per component.
    """
    ways = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    met = ways.join(least, ways.a == least.node)
    if larger_only:
        found = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return found.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); component is its smallest node.

    Each round is written to the checkpoint folder, so a lost executor costs
    one round.  The number of rounds grows with the logarithm of the longest
    chain.
    """
    checkpoint_root(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while (new := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = new
        now = _to_smallest(_to_smallest(now, larger_only=True), larger_only=False).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
