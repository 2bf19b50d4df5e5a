"""Each row with the row that follows it, however many rows a key has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def paired_with_next(df: DataFrame, key: str, bucket: Column, order: list[str], keep: list[str]) -> DataFrame:
    """``key``, ``this`` and ``next``: structs of ``keep`` for every two rows of a key that follow each other.

    Rows of a key follow each other by ``order``; ``bucket`` must not fall as ``order`` rises
    (an hour, for times). Rows are paired within a bucket first, so the rows of a busy key
    are spread over as many tasks as it has buckets. The last row of a bucket is then
    paired with the first one of the key's next bucket, which takes one row per bucket.
    """
    columns = F.struct(*keep)
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = df.withColumn("_bucket", bucket).select(
        key, "_bucket", columns.alias("this"), F.lead(columns).over(within).alias("next"),
        F.row_number().over(within).alias("_place"))
    inside = rows.where("next IS NOT NULL").select(key, "this", "next")
    edges = (rows.where("_place = 1 OR next IS NULL").groupBy(key, "_bucket")
             .agg(F.min_by("this", "_place").alias("first"), F.max_by("this", "_place").alias("last")))
    across = edges.select(key, F.col("last").alias("this"),
                          F.lead("first").over(Window.partitionBy(key).orderBy("_bucket")).alias("next"))
    return inside.unionByName(across.where("next IS NOT NULL"))
