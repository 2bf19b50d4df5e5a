"""Physical layout: spreading, co-locating and routing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin rows over exactly ``n`` partitions, ignoring their values."""
    return df.repartition(n)


def narrow(df: DataFrame, n: int) -> DataFrame:
    """Merge into at most ``n`` partitions without a shuffle."""
    return df.coalesce(n)


def key_output(keys: Sequence[str], n: int) -> Column:
    """Which of ``n`` outputs, numbered from 0, holds the rows with these ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")


def write_by_output(df: DataFrame, output: str, path: str) -> None:
    """Write the rows of each output number to a folder of its own, ``<output>=<number>``.

    Rows of one output are brought together, so that it has few files. Adaptive execution
    splits a large output over several tasks and files, so a busy key doesn't end in one task.
    """
    df.hint("rebalance", F.col(output)).write.partitionBy(output).parquet(path)


def output_rows(df: DataFrame, output: str, n: int) -> DataFrame:
    """Rows in each of the outputs 0 to ``n - 1``, to show skew; empty ones have 0."""
    counts = df.groupBy(output).agg(F.count(F.lit(1)).alias("rows"))
    outputs = df.sparkSession.range(n).select(F.col("id").cast("int").alias(output))
    return outputs.join(counts, output, "left").select(output, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def with_bucket(df: DataFrame, bucket: Column, out_col: str = "bucket") -> DataFrame:
    """Add a routing column computed by a user rule (e.g. length modulo n)."""
    return df.withColumn(out_col, bucket)


def write_routed(df: DataFrame, bucket_col: str, path: str, fmt: str = "parquet") -> None:
    """Write each bucket value to its own sub-folder ``bucket=<value>``.

    Rows are not re-shuffled by bucket: every task writes its own file per
    bucket it holds, so a large bucket never funnels through one task.
    """
    df.write.mode("errorifexists").partitionBy(bucket_col).format(fmt).save(path)
