"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component``, its group's least node, for every linked
    node but those least ones.  Alternating star operations point each node at
    smaller neighbours until only stars remain: the number of rounds grows with
    the logarithm of the graph's size, and hot nodes are combined before they
    are shuffled.  Links of a node to itself and repeated links count for nothing.
    """
    pairs = keep(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                 .filter("node != component").distinct(), "links")
    seen = None
    while True:
        both = pairs.toDF("u", "v").union(pairs.select(F.col("component").alias("u"), F.col("node").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("least", "u"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .filter("u != v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = (large.join(least, "u").select(F.col("v").alias("node"), F.col("least").alias("component"))
                 .union(least).filter("node != component").distinct())
        pairs = keep(small, "links")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == seen:
            return pairs
        seen = now
