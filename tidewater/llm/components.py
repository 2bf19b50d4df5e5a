"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``);
    a component is named by its least node.

    Alternates two steps until nothing changes: every node passes the least
    node it sees to its greater neighbours, then to its smaller ones. The number
    of rounds grows with the logarithm of the longest path. Links are stored
    after each round.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        greater = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(least.where("a > least").select("a", F.col("least").alias("b"))).distinct())
        smallest = greater.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(greater.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), "least")
                       .unionByName(smallest).distinct().withColumnRenamed("least", "b"))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
