"""Jobs on small tables that the tests make up: log lines, orders, events, ratings and staff."""

import datetime
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.estimates import distinct_estimate
from tidewater.operators.cooccurrence import shared_groups
from tidewater.plans import events, orders, text, visits
from tidewater.streaming import orders as streams
from tidewater.streaming.sinks import LateRowsDropped
from tidewater.streaming.sources import ENVELOPE_SCHEMA, read_envelope_files

T0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def log_line(ip, time, url, referrer="-"):
    return f'{ip} - - [{time:%d/%b/%Y:%H:%M:%S} +0800] "GET {url} HTTP/1.1" 200 5 "{referrer}" "agent"'


def record(offset, value, hours=0.0):
    return (None, value.encode(), "orders", 0, offset, T0 + datetime.timedelta(hours=hours), 0)


def test_click_paths_cross_hours_and_end_with_sessions(spark, scratch):
    at = lambda minute: T0 + datetime.timedelta(minutes=minute)
    lines = [log_line("a", at(m), url, ref) for m, url, ref in [
        (50, "/1", "https://Shop.example:8080/x"), (70, "/2", "-"), (70, "/2", "-"), (100, "/3", "-"), (131, "/1", "-")]]
    lines += [log_line("b", at(60 * 24 * 3), "/1"), log_line("a", at(60 * 24 * 2), "/1"), "cut off", ""]
    table(spark, scratch, "access_lines", list(enumerate(lines)), "line_id long, line string")
    assert {tuple(r) for r in visits.page_transitions(spark, scratch).collect()} == {
        ("/1", "/2", 1), ("/2", "/2", 1), ("/2", "/3", 1)}
    first, later = datetime.date(2026, 3, 1), datetime.date(2026, 3, 4)
    assert {tuple(r) for r in visits.visitor_retention(spark, scratch).collect()} == {
        (first, 0, 1), (first, 2, 1), (later, 0, 1)}
    assert {tuple(r) for r in visits.traffic_source_report(spark, scratch).collect()} == {
        ("shop.example:8080", 1, 0, 4, 1), ("-", 3, 3, 3, 2)}


def test_each_visitor_lies_in_one_output(spark, scratch):
    lines = [log_line(f"v{k % 300 if k % 3 else 0}", T0, "/") for k in range(1500)]
    table(spark, scratch, "access_lines", list(enumerate(lines)), "line_id long, line string")
    counted = visits.visitor_history_store(spark, scratch, out_dir=f"{scratch}/out").collect()
    assert len({r.ip for r in counted}) == len(counted) and sum(r.requests for r in counted) == 1500
    profile = {r.part_id: r.rows for r in spark.read.parquet(f"{scratch}/out/rows-per-output").collect()}
    held = Counter()
    for r in counted:
        held[r.part_id] += r.requests
    assert profile == held and sorted(profile) == list(range(10))


@pytest.mark.parametrize("block", [2, 256])
def test_items_of_large_groups_are_all_paired(spark, block):
    groups = {g: {f"i{k}" for k in range(3 * g) if (k * g) % 5} for g in range(1, 8)}
    want = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g int, i string")
    assert {(r.a, r.b): r.common for r in shared_groups(rows, "g", "i", block).collect()} == want


def test_words_fold_whatever_their_spelling(spark, scratch):
    table(spark, scratch, "word_lines", [(1, "Straße STRASSE ﬁle file"), (2, "Café Café  file"), (3, None)],
          "line_id long, line string")
    assert {tuple(r) for r in text.folded_word_counts(spark, scratch).collect()} == {
        ("strasse", 2, 2), ("file", 3, 2), ("café", 2, 2)}


def test_estimates_do_not_depend_on_the_split(spark):
    ids = spark.range(60_000).select(F.col("id").cast("string").alias("v"))
    found = {ids.repartition(n).agg(distinct_estimate("v", 12)).first()[0] for n in (1, 7)}
    assert len(found) == 1 and abs(found.pop() - 60_000) < 4_000


def test_order_profile_of_one_and_of_large_amounts(spark, scratch):
    for name, values, spread in (("one", ["a,1,1073.62"], 0), ("large", ["a,1,12345678901234567.00"] * 2, 0),
                                 ("two", ["a,1,1", "b,1,3"], 1)):
        table(spark, f"{scratch}/{name}", "order_feed", [record(k, v) for k, v in enumerate(values)], ENVELOPE_SCHEMA)
        found = orders.order_amount_profile(spark, f"{scratch}/{name}").first()
        assert (found.orders, found.amount_stddev) == (len(values), spread)
    table(spark, f"{scratch}/none", "order_feed", [record(0, "bad")], ENVELOPE_SCHEMA)
    assert tuple(orders.order_amount_profile(spark, f"{scratch}/none").first()) == (0, None, None, None, None)


def test_archive_files_hold_the_orders_in_turn(spark, scratch):
    table(spark, scratch, "order_feed", [record(k, "a,1,1", hours=k * 7 % 50) for k in range(50)], ENVELOPE_SCHEMA)
    orders.order_archive_sorted(spark, scratch, out_dir=f"{scratch}/out", files=4).collect()
    rows = spark.read.parquet(f"{scratch}/out").select("position", "_metadata.file_name").collect()
    files = defaultdict(list)
    for r in rows:
        files[r.file_name].append(r.position)
    assert len(files) > 1 and [p for name in sorted(files) for p in files[name]] == list(range(1, 51))


def test_odd_payload_items_cost_no_others(spark):
    lines = [r"""x data='{\"data\":[5,{\"detail\":\"{\\\"a\\\":\\\"x}\\\",\\\"i\\\":\\\"1\\\"}\"},{\"b\":1}],\"uid\":2}' y""",
             r"""x data='{\"data\":[{\"detail\":{\"a\":\"y\"}}]}'""", "x data='{\"data\":[", "none"]
    logs = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert {tuple(r) for r in events.payload_items(logs).collect()} == {(0, 1, "x}", "1"), (1, 0, "y", None)}


def test_only_text_types_and_logins_count(spark, scratch):
    body = '{"id":%s,"type":%s,"actor":{"login":%s},"created_at":"2026-03-01T10:00:00Z"}'
    rows = [body % v for v in (('"1"', '"push"', '"ann"'), ("2", "7", "8"), ("3", '"push"', "null"))]
    table(spark, scratch, "event_json", list(enumerate(rows)), "line_id long, value string")
    assert [tuple(r) for r in events.event_type_hourly_counts(spark, scratch).collect()] == [("2026-03-01T10", "push", 2)]
    assert [tuple(r) for r in events.top_actors(spark, scratch).collect()] == [("ann", 1)]


def test_late_orders_raise_and_copies_count_once(spark, scratch):
    def land(rows):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    land([record(0, "a,1,2.50"), record(1, "b,1,123456789012345678.00", 1)])
    land([record(0, "a,1,2.50"), record(2, "c,1,1", 2)])  # the first one comes again in a later batch
    run = lambda job, name: job(read_envelope_files(spark, f"{scratch}/in", 1), f"{scratch}/{name}", f"{scratch}/c-{name}")
    assert run(streams.keyed_state_totals, "state").first().orders == 3
    assert run(streams.province_totals_update, "totals").first().amt_total == 123456789012345681.5
    land([record(3, "d,1,1", 90)])
    land([record(4, "e,1,1", 91)])
    land([record(5, "f,1,1", 3)])
    with pytest.raises(LateRowsDropped):
        run(streams.province_totals_update, "late")


def test_ledger_goes_on_after_a_broken_write(spark, scratch):
    spark.createDataFrame([record(0, "a,1,2"), record(1, "b,1,2")], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/in")
    # A write that stopped half-way leaves its folder without a finished file.
    spark.createDataFrame([("x",)], "value string").write.text(f"{scratch}/ledger/version={0:012d}-broken/_temporary/0")
    for run in (1, 2):
        ledger = streams.offset_ledger(read_envelope_files(spark, f"{scratch}/in"), f"{scratch}/ledger",
                                       f"{scratch}/r{run}", f"{scratch}/c{run}")
        assert [tuple(r) for r in ledger.collect()] == [("orders_0", 2)]
