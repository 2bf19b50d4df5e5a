"""How many groups hold two items together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most items of a group that are paired in one place.
BLOCK = 256


def shared_groups(members: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """``a, b, common``: for items ``a < b``, the number of groups that hold both. ``members`` is distinct.

    The items of a large group are dealt into blocks of about ``block`` items, and every two
    blocks are paired in a place of their own, so no task makes all pairs of a large group.
    Pairs are counted where they are made, before anything is shuffled.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = members.join(sizes, group).withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    blocks = dealt.groupBy(group, "_blocks", "_own").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    # The place of two blocks is named by both numbers, the smaller one first.
    others = blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    places = (others.groupBy(group, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
              .agg(F.max(F.when(F.col("_own") <= F.col("_other"), F.col("_items"))).alias("_one"),
                   F.max(F.when(F.col("_own") >= F.col("_other"), F.col("_items"))).alias("_two")))
    lefts = places.select(F.col("_low") == F.col("_high"), F.explode("_one").alias("_a"), "_two").toDF("_same", "_a", "_two")
    pairs = lefts.select("_same", "_a", F.explode("_two").alias("_b")).where(~F.col("_same") | (F.col("_a") < F.col("_b")))
    return (pairs.groupBy(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .agg(F.count(F.lit(1)).alias("common")))
