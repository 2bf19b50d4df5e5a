"""Streaming order jobs over the message-log envelope.

All share one front end (``stream_orders``): the batch jobs' parser keeps
valid orders, and a watermark on the record time bounds the deduplication
state (a redelivered copy is dropped while its original is remembered, or
as a late record after). The watermark delay must exceed the lateness of
real records (hours here), otherwise late originals would be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from uuid import uuid4

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.times import local_day_key, parse_offset_minutes
from tidewater.plans.orders import RECORD_KEY, classify_orders
from tidewater.sources.jdbc import execute_statements, table_exists, upsert_jdbc, write_jdbc
from tidewater.streaming.paths import path_exists
from tidewater.streaming.sinks import (kept, last_batch, latest_per_key, per_batch_parquet, read_batches,
                                       run_to_completion)

DEDUP_DELAY = "1 day"


def deduped(envelope: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """Each ``(topic, partition, offset)`` once, with state bounded by a watermark."""
    return envelope.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_KEY)


ORDER_STREAM_COLUMNS = ["topic", "partition", "offset", "order_id", "province_id", "amount",
                        "amount_exact", "timestamp"]


def stream_orders(envelope: DataFrame, delay: str = DEDUP_DELAY, every_record_moves_time: bool = False) -> DataFrame:
    """Valid distinct orders of an envelope stream (``timestamp`` kept as event time).

    By default records are parsed before deduplication (copies are
    identical), so only valid orders enter the deduplication state; the
    validity filter then sits below the watermark, so only valid orders
    advance event time. With ``every_record_moves_time`` records are
    deduplicated first and every record, valid or not, advances it.
    """
    if every_record_moves_time:
        parsed = classify_orders(deduped(envelope, delay)).where(F.col("reason").isNull())
        return parsed.select(*ORDER_STREAM_COLUMNS)
    parsed = (classify_orders(envelope.withWatermark("timestamp", delay))
              .where(F.col("reason").isNull()).select(*ORDER_STREAM_COLUMNS))
    return parsed.dropDuplicatesWithinWatermark(RECORD_KEY)


def _totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("province_id").agg(F.sum("amount_exact").alias("_total"))


def _as_double_total(df: DataFrame, name: str = "amt_total") -> DataFrame:
    return df.withColumn(name, F.col("_total").cast("double")).drop("_total")


def topic_decode(envelope: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Each distinct record's coordinates, time and value as UTF-8 text."""
    records = deduped(envelope).select(
        *RECORD_KEY, "timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
    run_to_completion(records.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                      checkpoint)
    return envelope.sparkSession.read.parquet(out_dir)


def offset_ranges(envelope: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Per batch: smallest offset and largest offset + 1 of each topic partition;
    returned merged over all batches. Every record counts, valid or not."""
    def spans(records: DataFrame) -> DataFrame:
        return records.groupBy("topic", "partition").agg(
            F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))

    def ranges(batch: DataFrame, batch_id: int) -> None:
        per_batch_parquet(out_dir)(spans(batch), batch_id)

    run_to_completion(envelope.writeStream.foreachBatch(ranges), checkpoint)
    rows = read_batches(envelope.sparkSession, out_dir, spans(envelope).schema)
    return rows.groupBy("topic", "partition").agg(F.min("from_offset").alias("from_offset"),
                                                  F.max("until_offset").alias("until_offset"))


def province_totals_update(envelope: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None, tasks: int | None = None) -> DataFrame:
    """Running total per province; each batch emits only provinces it changed.

    Returns the latest emitted total of every province. ``tasks`` is the number of tasks
    that share the state; small batches take less time with few.
    """
    totals = _totals(stream_orders(envelope))
    run_to_completion(totals.writeStream.outputMode("update").foreachBatch(per_batch_parquet(out_dir)),
                      checkpoint, trigger, tasks=tasks)
    return _as_double_total(latest_per_key(read_batches(envelope.sparkSession, out_dir, totals.schema),
                                           ["province_id"], ["_total"]))


def province_totals_snapshot(envelope: DataFrame, out_dir: str, checkpoint: str,
                             trigger: dict | None = None) -> DataFrame:
    """Running totals emitting every province seen so far after each batch.

    Restartable: state and offsets live in the checkpoint. Returns the
    newest snapshot.
    """
    totals = _totals(stream_orders(envelope))
    run_to_completion(totals.writeStream.outputMode("complete").foreachBatch(per_batch_parquet(out_dir)),
                      checkpoint, trigger)
    snapshot = last_batch(read_batches(envelope.sparkSession, out_dir, totals.schema))
    return _as_double_total(snapshot.select("province_id", "_total"))


STATE_OUTPUT = "province_id int, total string, orders long"
STATE_SCHEMA = "total string, orders long"


def _update_province_state(key: tuple, batches: Iterator[pd.DataFrame],
                           state: GroupState) -> Iterator[pd.DataFrame]:
    """User state function: running total and order count, never expired."""
    held, orders = state.get if state.exists else ("0", 0)
    total = Decimal(held)
    with localcontext(prec=60):
        for pdf in batches:
            total += sum(pdf["total"], Decimal(0))
            orders += int(pdf["orders"].sum())
    state.update((str(total), orders))
    yield pd.DataFrame({"province_id": [key[0]], "total": [str(total)], "orders": [orders]})


def _sum_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with the total and number of orders per province for the whole task."""
    sums: dict[int, tuple[Decimal, int]] = {}
    with localcontext(prec=60):
        for pdf in batches:
            for province, amounts in pdf.groupby("province_id")["amount_exact"]:
                total, orders = sums.get(int(province), (Decimal(0), 0))
                sums[int(province)] = total + sum(amounts, Decimal(0)), orders + len(amounts)
    yield pd.DataFrame([(p, *held) for p, held in sums.items()], columns=["province_id", "total", "orders"])


def keyed_state_totals(envelope: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> DataFrame:
    """Running totals kept by a user state function, one row per province
    present in each batch. Tasks add up their own orders first, so a busy province
    sends the state function one row per task. Totals are exact decimals of any
    size, kept as text. Returns the latest row per province."""
    orders = stream_orders(envelope).select("province_id", "amount_exact")
    sums = orders.mapInPandas(_sum_in_task, "province_id int, total decimal(38,2), orders long")
    stateful = sums.groupBy("province_id").applyInPandasWithState(
        _update_province_state, STATE_OUTPUT, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    run_to_completion(stateful.writeStream.outputMode("update").foreachBatch(per_batch_parquet(out_dir)),
                      checkpoint, trigger)
    latest = latest_per_key(read_batches(envelope.sparkSession, out_dir, stateful.schema), ["province_id"],
                            ["total", "orders"])
    return latest.select("province_id", F.col("total").cast("double").alias("amt_total"), "orders")


def daily_province_totals(envelope: DataFrame, out_dir: str, checkpoint: str, zone: str = "UTC+08:00",
                          trigger: dict | None = None) -> DataFrame:
    """Totals per province per local day in one continuous query.

    Day windows start at local midnight of the fixed zone; a record counts
    in the day of its own time, late or not (within the watermark delay),
    and state of days behind the watermark is dropped.
    """
    offset = parse_offset_minutes(zone)
    start = f"{(-offset) % (24 * 60)} minutes"
    daily = (stream_orders(envelope)
             .groupBy(F.window("timestamp", "1 day", "1 day", start).alias("w"), "province_id")
             .agg(F.sum("amount_exact").alias("_total"))
             .select(local_day_key(F.col("w.start"), offset).alias("day"), "province_id", "_total"))
    run_to_completion(daily.writeStream.outputMode("update").foreachBatch(per_batch_parquet(out_dir)),
                      checkpoint, trigger)
    return _as_double_total(latest_per_key(read_batches(envelope.sparkSession, out_dir, daily.schema),
                                           ["day", "province_id"], ["_total"]))


def _windowed(envelope: DataFrame, size: str, slide: str, with_total: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("orders")]
    if with_total:
        aggs.append(F.sum("amount_exact").alias("_total"))
    return (stream_orders(envelope)
            .groupBy(F.window("timestamp", size, slide).alias("w"), "province_id").agg(*aggs)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "province_id", *[a for a in ["orders", "_total"] if with_total or a == "orders"]))


def sliding_counts(envelope: DataFrame, out_dir: str, checkpoint: str, size: str = "6 seconds",
                   slide: str = "3 seconds", trigger: dict | None = None) -> DataFrame:
    """Orders per province in every ``[start, start + size)`` window, starts every
    ``slide``. Update mode, so open windows are reported too; returns the
    latest count of every (window, province)."""
    counts = _windowed(envelope, size, slide, with_total=False)
    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(per_batch_parquet(out_dir)),
                      checkpoint, trigger)
    return latest_per_key(read_batches(envelope.sparkSession, out_dir, counts.schema),
                          ["window_start", "window_end", "province_id"], ["orders"])


def sliding_reduce(envelope: DataFrame, out_dir: str, checkpoint: str, size: str = "6 seconds",
                   slide: str = "3 seconds", trigger: dict | None = None) -> DataFrame:
    """Order count and exact amount total per province and window
    (tumbling when ``slide == size``)."""
    sums = _windowed(envelope, size, slide, with_total=True)
    run_to_completion(sums.writeStream.outputMode("update").foreachBatch(per_batch_parquet(out_dir)),
                      checkpoint, trigger)
    latest = latest_per_key(read_batches(envelope.sparkSession, out_dir, sums.schema),
                            ["window_start", "window_end", "province_id"], ["orders", "_total"])
    return _as_double_total(latest)


def late_window_counts(envelope: DataFrame, out_dir: str, checkpoint: str, size: str = "1 hour",
                       delay: str = "10 minutes", trigger: dict | None = None) -> DataFrame:
    """Tumbling-window order counts that drop records later than ``delay``.

    Append mode: a window is written once, when the watermark passes its
    end, and its state is then discarded; later records for it are dropped.
    """
    orders = stream_orders(envelope, delay, every_record_moves_time=True)
    counts = (orders.groupBy(F.window("timestamp", size).alias("w"), "province_id")
              .agg(F.count(F.lit(1)).alias("orders"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "province_id", "orders"))
    run_to_completion(counts.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                      checkpoint, trigger, allow_late=True)
    return envelope.sparkSession.read.parquet(out_dir)


WINDOW_TABLE_DDL = "CREATE TABLE {table} (provinceId INTEGER, count BIGINT)"


def latest_window_to_jdbc(envelope: DataFrame, url: str, table: str, checkpoint: str,
                          size: str = "6 seconds", slide: str = "3 seconds", delay: str = DEDUP_DELAY,
                          trigger: dict | None = None) -> DataFrame:
    """Keep a SQL table holding the newest closed, non-empty window's counts.

    Windows are emitted in append mode (closed by the watermark, which every
    record advances, valid or not); each batch replaces the table's rows with
    its newest window. A batch without closed windows leaves the table
    untouched.
    """
    spark = envelope.sparkSession
    if not table_exists(spark, url, table):
        execute_statements(spark, url, [WINDOW_TABLE_DDL.format(table=table)])
    counts = (stream_orders(envelope, delay, every_record_moves_time=True)
              .groupBy(F.window("timestamp", size, slide).alias("w"), "province_id")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), "province_id", "count"))

    def replace_with_newest(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as closed:
            newest = closed.agg(F.max("window_start").alias("_newest"))
            rows = (closed.join(newest, F.col("window_start") == F.col("_newest"))
                    .select(F.col("province_id").alias("provinceId"), "count"))
            if rows.isEmpty():
                return
            write_jdbc(rows, url, table, mode="overwrite", properties={"truncate": "true"})

    run_to_completion(counts.writeStream.outputMode("append").foreachBatch(replace_with_newest),
                      checkpoint, trigger)
    return spark.read.jdbc(url, table, properties={}).select(
        F.col("PROVINCEID").cast("int").alias("provinceId"), F.col("COUNT").cast("bigint").alias("count"))


TOTALS_TABLE_DDL = "CREATE TABLE {table} (province_id INTEGER PRIMARY KEY, order_amt DOUBLE)"
STAGING_TABLE_DDL = "CREATE TABLE {table} (province_id INTEGER, order_amt DOUBLE)"


def upsert_totals_to_jdbc(envelope: DataFrame, url: str, table: str, checkpoint: str,
                          trigger: dict | None = None) -> DataFrame:
    """Running province totals upserted into a SQL table keyed by province.

    Each batch stages its absolute totals in parallel and applies them with
    one MERGE, so replaying a batch leaves the table unchanged.
    """
    spark = envelope.sparkSession
    staging = f"{table}_STAGE"
    for name, ddl in ((table, TOTALS_TABLE_DDL), (staging, STAGING_TABLE_DDL)):
        if not table_exists(spark, url, name):
            execute_statements(spark, url, [ddl.format(table=name)])
    totals = _as_double_total(_totals(stream_orders(envelope)), "order_amt")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as totals_now:
            if totals_now.isEmpty():
                return
            upsert_jdbc(totals_now, url, table, ["province_id"], ["order_amt"], staging)

    run_to_completion(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)
    return spark.read.jdbc(url, table, properties={}).select(
        F.col("PROVINCE_ID").cast("int").alias("province_id"), F.col("ORDER_AMT").alias("order_amt"))


def batch_output(envelope: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Write every non-empty batch of parsed orders under its batch number."""
    orders = stream_orders(envelope).drop("amount_exact", "timestamp")
    run_to_completion(orders.writeStream.foreachBatch(per_batch_parquet(out_dir)), checkpoint, trigger)
    return read_batches(envelope.sparkSession, out_dir, orders.schema)


def offset_ledger(envelope: DataFrame, ledger_dir: str, results_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> DataFrame:
    """Consume from the offsets in a ledger and keep the ledger up to date.

    Records below a partition's ledger offset are skipped (0 when absent).
    Each batch first writes its results (province totals of the batch)
    idempotently under its batch id, then all its offsets in one new ledger
    version, written as a single atomic folder commit. Returns the newest
    ledger: ``ledger_key = topic_partition, next_offset``.
    """
    spark = envelope.sparkSession
    start = read_ledger(spark, ledger_dir)
    fresh = (envelope.withColumn("ledger_key", F.concat_ws("_", "topic", F.col("partition").cast("string")))
             .join(F.broadcast(start), "ledger_key", "left")
             .where(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0)))
             .drop("next_offset"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as records:
            if records.isEmpty():
                return
            orders = classify_orders(records.dropDuplicates(RECORD_KEY)).where(F.col("reason").isNull())
            totals = orders.groupBy("province_id").agg(F.sum("amount_exact").cast("double").alias("amt_total"))
            per_batch_parquet(results_dir)(totals, batch_id)
            seen = records.groupBy("ledger_key").agg((F.max("offset") + 1).alias("next_offset"))
            # One row per topic partition. All of it is read before the next version is written.
            merged = (read_ledger(spark, ledger_dir).unionByName(seen)
                      .groupBy("ledger_key").agg(F.max("next_offset").alias("next_offset"))).collect()
            (spark.createDataFrame(merged, LEDGER_SCHEMA).coalesce(1)
             .write.parquet(f"{ledger_dir}/version={_newest_version(spark, ledger_dir) + 1:012d}-{uuid4().hex}"))

    run_to_completion(fresh.writeStream.foreachBatch(commit), checkpoint, trigger)
    return read_ledger(spark, ledger_dir)


LEDGER_SCHEMA = "ledger_key string, next_offset long"


def _newest_version(spark: SparkSession, ledger_dir: str) -> int:
    """Number of the newest ledger version, -1 when there is none. Versions follow the
    ledger, not the batches, whose numbers start again with a new checkpoint."""
    try:
        versions = spark.read.schema(LEDGER_SCHEMA + ", version string").parquet(ledger_dir)
    except AnalysisException:
        return -1
    newest = versions.agg(F.max("version")).first()[0]
    return -1 if newest is None else int(newest.split("-")[0])


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Newest ledger version (empty when there is none yet).

    Versions are folders ``version=<n>-<unique>``; a version becomes visible only
    when its write job commits, so a partly written one is never read, and the next
    attempt gets a folder of its own.
    """
    try:
        versions = spark.read.schema(LEDGER_SCHEMA + ", version string").parquet(ledger_dir)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(newest, "version").select("ledger_key", "next_offset")


def drain_on_marker(envelope: DataFrame, out_dir: str, checkpoint: str, marker: str,
                    poll_seconds: float = 10.0, batch_interval: str = "1 second") -> DataFrame:
    """Run the update-mode totals job until ``marker`` exists, then stop cleanly.

    The marker is checked every ``poll_seconds``. On the marker the running
    query is stopped, and one more run on the same checkpoint processes all
    input received so far before returning, so nothing is lost and a later
    start resumes from the checkpoint.
    """
    totals = _totals(stream_orders(envelope))
    writer = (totals.writeStream.outputMode("update").foreachBatch(per_batch_parquet(out_dir))
              .option("checkpointLocation", checkpoint))
    query = writer.trigger(processingTime=batch_interval).start()
    try:
        while query.isActive and not path_exists(marker):
            query.awaitTermination(poll_seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    run_to_completion(totals.writeStream.outputMode("update").foreachBatch(per_batch_parquet(out_dir)),
                      checkpoint)
    return _as_double_total(latest_per_key(read_batches(envelope.sparkSession, out_dir, totals.schema),
                                           ["province_id"], ["_total"]))
