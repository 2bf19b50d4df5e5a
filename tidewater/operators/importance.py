"""Long-run shares of steps on the nodes of a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.session import materialize


def long_run_shares(nodes: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """``node, share``: how often an endless walk is on each node.

    ``nodes`` has distinct values in ``node``; ``links`` has ``source``, ``target`` and ``weight``. With
    probability ``follow`` a step takes a link of its node in proportion to the weights;
    otherwise, and where there is no link, it goes to any node with equal probability.
    Steps repeat until no share changes by more than ``tolerance`` of itself.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("total"))
    weighed = materialize(links.join(out, "source").select(
        "source", "target", (follow * F.col("weight") / F.col("total")).alias("part")), "links")
    # What arrives over links is kept apart from what arrives by jumps, which is the same for all nodes.
    state = materialize(nodes.select("node", F.lit(0.0).alias("arrived")), "shares")
    count = state.count()
    jumped, change = 1 / max(count, 1), 1.0
    while count and change > tolerance:
        share = F.col("arrived") + F.lit(jumped)
        over_links = state.select(F.col("node").alias("source"), share.alias("share")).join(weighed, "source").select(
            F.col("target").alias("node"), (F.col("share") * F.col("part")).alias("now"), F.lit(None).alias("arrived"))
        seen = Observation()
        # The nodes themselves are rows too, so that those without arrivals stay.
        state = materialize(
            over_links.unionByName(state.select("node", F.lit(0.0).alias("now"), "arrived"))
            .groupBy("node").agg(F.sum("now").alias("now"), F.max("arrived").alias("arrived"))
            .observe(seen, F.sum("now").alias("arrived"), F.max(F.abs(F.col("now") - F.col("arrived")) / share).alias("change"))
            .select("node", F.col("now").alias("arrived")), "shares")
        before, jumped = jumped, (1 - seen.get["arrived"]) / count
        change = seen.get["change"] + abs(jumped - before) / before
    return state.select("node", (F.col("arrived") + F.lit(jumped)).alias("share"))
