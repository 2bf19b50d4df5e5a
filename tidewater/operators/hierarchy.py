"""Totals over everything below a row, where each row names the one above it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def loops(links: DataFrame) -> DataFrame:
    """``node, loop`` for the nodes that reach themselves over ``links`` (columns ``node``, ``up``;
    one row per node, none for a top one). ``loop`` is the least node of the loop.

    Every round doubles the number of links that a row has followed. Rows that get past a top
    leave, so that only rows that lead into a loop stay in the end.
    """
    active = materialize(links.select("node", "up", F.col("node").alias("loop")), "links")
    followed, before, count = 1, None, active.count()
    # A round without losses means that no chain ends any more; the rest is a way into a loop and once around it.
    while count and (count != before or followed < count):
        ahead = active.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("loop").alias("ahead"))
        active = materialize(active.join(ahead, "up").select(
            "node", F.col("next").alias("up"), F.least("loop", "ahead").alias("loop")), "links")
        followed, before, count = 2 * followed, count, active.count()
    return active.join(active.select(F.col("up").alias("node")).distinct(), "node").select("node", "loop")


def totals_below(rows: DataFrame, amounts: list[str]) -> DataFrame:
    """``node`` and the sums of ``amounts`` over it and all nodes below it.

    ``rows`` has one row per ``node``, with ``up`` null at the top, and no loops. After a
    round in which rows look ``n`` levels up, every sum covers ``2 n`` levels. The
    number of rounds grows with the logarithm of the longest chain.
    """
    state = materialize(rows.select("node", "up", *amounts), "totals")
    while not state.where("up IS NOT NULL").isEmpty():
        climbing = state.where("up IS NOT NULL")
        ahead = climbing.select(F.col("node").alias("up"), F.col("up").alias("next"))
        moved = climbing.select(F.col("up").alias("node"), F.lit(None).alias("up"), *amounts)
        # Sums keep all digits of decimals, which adding two columns would not.
        state = materialize(
            climbing.join(ahead, "up", "left").select("node", F.col("next").alias("up"), *amounts)
            .unionByName(state.where("up IS NULL")).unionByName(moved)
            .groupBy("node").agg(F.max("up").alias("up"), *[F.sum(a).alias(a) for a in amounts]), "totals")
    return state.drop("up")
