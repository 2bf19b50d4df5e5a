"""Replay-safe sinks for ``foreachBatch`` and readers over what they hold."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import LongType, StructField, StructType


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch for the duration of a ``foreachBatch`` call, so
    several actions on it share one execution of the batch plan."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def per_batch_parquet(out_dir: str, skip_empty: bool = True) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``out_dir/batch_id=N``.

    A replayed batch overwrites its own folder, so output is exactly-once;
    empty batches write nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as rows:
            if skip_empty and rows.isEmpty():
                return
            rows.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, out_dir: str, columns: StructType) -> DataFrame:
    """Union of all written batches, with their ``batch_id``; empty when no batch had rows."""
    schema = StructType([*columns.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(schema).option("basePath", out_dir).parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order_col: str = "batch_id") -> DataFrame:
    """For each key, the values of its row with the greatest ``order_col``."""
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order_col)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def last_batch(rows: DataFrame, order_col: str = "batch_id") -> DataFrame:
    """Rows of the newest batch only (a complete-mode snapshot)."""
    newest = rows.agg(F.max(order_col).alias("_newest"))
    return rows.join(newest, F.col(order_col) == F.col("_newest")).drop("_newest")


class LateRowsDropped(RuntimeError):
    """A stream dropped rows that came later than its watermark allows."""


class _LateRows(StreamingQueryListener):
    """Adds up the rows that each run's state operators dropped as too late."""

    def __init__(self):
        self.dropped: dict[str, int] = {}
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        late = sum(operator.numRowsDroppedByWatermark for operator in event.progress.stateOperators)
        self.dropped[run] = self.dropped.get(run, 0) + late

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


@contextmanager
def shuffle_tasks(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Streams started within the block deal their rows and state to so many tasks (None: as the session says)."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    if tasks:
        spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_to_completion(writer, checkpoint: str, trigger: dict | None = None, allow_late: bool = False,
                      tasks: int | None = None) -> int:
    """Start a stream writer with a checkpoint, wait for it to finish, and return the number of
    rows dropped as too late.

    The default trigger drains everything available, then stops. Unless ``allow_late`` is
    set, dropped rows raise ``LateRowsDropped``: what the run wrote lacks them, and a longer
    watermark delay would keep them. A new checkpoint keeps its state in ``tasks`` parts.
    """
    spark = SparkSession.active()
    streams = spark.streams
    late = _LateRows()
    streams.addListener(late)
    try:
        with shuffle_tasks(spark, tasks):
            query = (writer.option("checkpointLocation", checkpoint)
                     .trigger(**(trigger or {"availableNow": True})).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        # Progress reports arrive in order, the end of the run last.
        late.ended[str(query.runId)].wait(60)
    finally:
        streams.removeListener(late)
    dropped = late.dropped.get(str(query.runId), 0)
    if dropped and not allow_late:
        raise LateRowsDropped(f"{dropped} rows came later than the watermark allows and were dropped")
    return dropped


def to_console(stream: DataFrame, output_mode: str = "update", trigger: dict | None = None):
    """Print each batch's rows (a debugging sink); returns the running query."""
    writer = stream.writeStream.format("console").outputMode(output_mode).option("truncate", "false")
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
