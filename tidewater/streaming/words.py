"""Streaming word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.text import word_count
from tidewater.streaming.sinks import last_batch, per_batch_parquet, read_batches, run_to_completion


def cumulative_word_count(lines: DataFrame, column: str, out_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> DataFrame:
    """Counts over every line received, re-emitted in full after each batch.

    The checkpoint keeps counts and offsets, so a restart continues without
    loss or double counting. Returns the newest full table.
    """
    counts = word_count(lines, column)
    run_to_completion(counts.writeStream.outputMode("complete").foreachBatch(per_batch_parquet(out_dir)),
                      checkpoint, trigger)
    return last_batch(read_batches(lines.sparkSession, out_dir, counts.schema)).select("word", "count")


def per_batch_word_count(lines: DataFrame, column: str, out_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> DataFrame:
    """Counts of each micro-batch on its own (stateless): ``batch_id, word, count``."""
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        per_batch_parquet(out_dir)(word_count(batch, column), batch_id)

    run_to_completion(lines.writeStream.foreachBatch(count_batch), checkpoint, trigger)
    return read_batches(lines.sparkSession, out_dir, word_count(lines, column).schema).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "word", "count")
