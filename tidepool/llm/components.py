"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node in ``links`` (a, b) with the smallest node it reaches.

    Returns (node, component).  Alternates two steps until nothing changes:
    each node's larger neighbours link to its smallest neighbour, then its
    smaller ones do.  Every round is a few joins over the link table; the
    number of rounds grows with the logarithm of the longest path.  Null ends
    and links from a node to itself are ignored.
    """
    current = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while (state := _state(current)) != before:
        before = state
        both = current.select("high", "low").union(current.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = (both.join(least, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        larger = saved(larger, "links")
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = (larger.join(least, "node").where("other <> least").select("other", "least")
                   .union(least.select("node", "least")))
        current = saved(smaller.toDF("high", "low").distinct(), "links")
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select("low", "low").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
