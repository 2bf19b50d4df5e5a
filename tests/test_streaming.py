"""Streaming jobs on small hand-built envelope files (made-up orders)."""

import datetime
import os
import uuid

from pyspark.sql import functions as F

from tidewater.plans.orders import province_totals_of, valid_orders
from tidewater.streaming import orders as streams
from tidewater.streaming.sources import ENVELOPE_SCHEMA, read_envelope_files

UTC = datetime.timezone.utc
T0 = datetime.datetime(2026, 3, 1, 0, 0, tzinfo=UTC)


def _batch_rows(start, values, partition=0):
    return [(None, None if v is None else v.encode(), "orders", partition, start + i,
             T0 + datetime.timedelta(seconds=2 * (start + i)), 0) for i, v in enumerate(values)]


BATCHES = [
    _batch_rows(0, ["a,1,10.10", "b,2,5.00", "bad", "c,1,0.05"]),
    _batch_rows(4, ["d,2,1.25", None, "e,3,2.00", "b,2,5.00"]),
    _batch_rows(8, ["f,1,1.00", "g,1,3.33", ",,", "h,3,0.67"]),
]


def _land(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _expected_totals(spark):
    env = spark.createDataFrame([r for b in BATCHES for r in b], ENVELOPE_SCHEMA)
    return {r.province_id: r.amt_total for r in province_totals_of(valid_orders(env, keep_exact=True)).collect()}


def _as_dict(df, key="province_id", value="amt_total"):
    return {r[key]: r[value] for r in df.collect()}


def test_totals_update_snapshot_and_state_agree(spark, scratch):
    _land(spark, f"{scratch}/in", BATCHES)
    want = _expected_totals(spark)
    assert want == {1: 14.48, 2: 11.25, 3: 2.67}

    env = read_envelope_files(spark, f"{scratch}/in", 1)
    update = streams.province_totals_update(env, f"{scratch}/u", f"{scratch}/cu")
    assert _as_dict(update) == want
    per_batch = spark.read.parquet(f"{scratch}/u")
    # Update mode: the third batch touches provinces 1 and 3 only.
    assert sorted(r.province_id for r in per_batch.where("batch_id = 2").collect()) == [1, 3]

    snap = streams.province_totals_snapshot(read_envelope_files(spark, f"{scratch}/in", 1),
                                            f"{scratch}/s", f"{scratch}/cs")
    assert _as_dict(snap) == want
    assert spark.read.parquet(f"{scratch}/s").where("batch_id = 2").count() == 3

    state = streams.keyed_state_totals(read_envelope_files(spark, f"{scratch}/in", 1),
                                       f"{scratch}/k", f"{scratch}/ck")
    assert {r.province_id: (r.amt_total, r.orders) for r in state.collect()} == {
        1: (14.48, 4), 2: (11.25, 3), 3: (2.67, 2)}


def test_restart_continues_without_loss_or_double_count(spark, scratch):
    want = _expected_totals(spark)
    folder = f"{scratch}/in"
    _land(spark, folder, BATCHES[:1])
    first = streams.province_totals_snapshot(read_envelope_files(spark, folder, 1), f"{scratch}/o", f"{scratch}/c")
    assert _as_dict(first) == {1: 10.15, 2: 5.0}
    _land(spark, folder, BATCHES[1:])
    again = streams.province_totals_snapshot(read_envelope_files(spark, folder, 1), f"{scratch}/o", f"{scratch}/c")
    assert _as_dict(again) == want


def test_sliding_windows_count_each_order_twice(spark, scratch):
    _land(spark, f"{scratch}/in", BATCHES)
    env = read_envelope_files(spark, f"{scratch}/in", 1)
    counts = streams.sliding_counts(env, f"{scratch}/o", f"{scratch}/c")
    reduced = streams.sliding_reduce(read_envelope_files(spark, f"{scratch}/in", 1), f"{scratch}/r", f"{scratch}/cr")
    assert counts.agg(F.sum("orders")).first()[0] == 2 * 9
    a = {(r.window_start, r.province_id): r.orders for r in counts.collect()}
    b = {(r.window_start, r.province_id): r.orders for r in reduced.collect()}
    assert a == b
    assert reduced.agg(F.round(F.sum("amt_total"), 2)).first()[0] == round(2 * (14.48 + 11.25 + 2.67), 2)


def test_drain_on_marker_processes_everything(spark, scratch):
    _land(spark, f"{scratch}/in", BATCHES)
    marker = os.path.join(scratch, "STOP")
    open(marker, "w").close()
    out = streams.drain_on_marker(read_envelope_files(spark, f"{scratch}/in", 1), f"{scratch}/o",
                                  f"{scratch}/c", marker, poll_seconds=1)
    assert _as_dict(out) == _expected_totals(spark)


def test_offset_ledger_resumes_from_saved_offsets(spark, scratch):
    folder, ledger = f"{scratch}/in", f"{scratch}/ledger"
    _land(spark, folder, BATCHES[:2])
    first = streams.offset_ledger(read_envelope_files(spark, folder, 1), ledger, f"{scratch}/r1", f"{scratch}/c1")
    assert {r.ledger_key: r.next_offset for r in first.collect()} == {"orders_0": 8}
    _land(spark, folder, BATCHES[2:])
    # A fresh checkpoint: only the ledger says where to start.
    again = streams.offset_ledger(read_envelope_files(spark, folder, 1), ledger, f"{scratch}/r2", f"{scratch}/c2")
    assert {r.ledger_key: r.next_offset for r in again.collect()} == {"orders_0": 12}
    second_run = spark.read.parquet(f"{scratch}/r2")
    assert {r.province_id: r.amt_total for r in second_run.collect()} == {1: 4.33, 3: 0.67}


def test_batches_never_exceed_the_record_cap(spark, scratch):
    folder = f"{scratch}/in"
    rows = [r for b in BATCHES for r in b]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.option("maxRecordsPerFile", 3).parquet(folder)
    cap = 6
    env = read_envelope_files(spark, folder, max_files_per_trigger=cap // 3)
    query = (env.writeStream.format("noop").option("checkpointLocation", f"{scratch}/c")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    sizes = [p["numInputRows"] for p in query.recentProgress]
    assert sum(sizes) == len(rows)
    assert max(sizes) <= cap


def test_custom_source_reads_every_segment_once(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tidewater.streaming.custom_source import read_order_log

    folder = os.path.join(scratch, "segments")
    os.makedirs(folder)
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    for n, rows in enumerate(BATCHES):
        cols = list(zip(*rows))
        table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
        pq.write_table(table, os.path.join(folder, f"segment-{n:08d}.parquet"))
    out = streams.batch_output(read_order_log(spark, folder), f"{scratch}/o", f"{scratch}/c")
    assert sorted(r.offset for r in out.collect()) == [0, 1, 3, 4, 6, 7, 8, 9, 11]
