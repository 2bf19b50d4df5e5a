"""Record parsers and jobs on small hand-built tables with odd rows.

All lines here, including the malformed ones, are made up for the tests.
"""

import datetime


from tidewater.plans.events import event_fields, payload_items
from tidewater.plans.orders import classify_orders, valid_orders
from tidewater.plans.ratings import parse_ratings
from tidewater.plans.scores import parse_scores
from tidewater.plans.weblog import parse_access_log, sessionize
from tidewater.streaming.sources import ENVELOPE_SCHEMA

UTC = datetime.timezone.utc
T0 = datetime.datetime(2026, 3, 1, 0, 0, tzinfo=UTC)


def envelope(spark, values):
    rows = [(None, None if v is None else v.encode(), "orders", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_order_values(spark):
    values = ["1,2,3.50", "1,2,3.50,", " 1 , 2 , 3 \n", "1,2", "1,2,3,4", "1,,3", "1,x,3", "1,2,NaN",
              None, "", "   ", "1,2,3,,", "a,12,-0.25", "1,2,1e3", "1,2147483648,1"]
    got = [(r.offset, r.reason, r.province_id, r.amount)
           for r in classify_orders(envelope(spark, values)).orderBy("offset").collect()]
    assert got == [
        (0, None, 2, 3.5), (1, None, 2, 3.5), (2, None, 2, 3.0), (3, "field count", None, None),
        (4, "field count", None, None), (5, "bad province", None, None), (6, "bad province", None, None),
        (7, "bad amount", None, None), (8, "null value", None, None), (9, "blank value", None, None),
        (10, "blank value", None, None), (11, None, 2, 3.0), (12, None, 12, -0.25), (13, "bad amount", None, None),
        (14, "bad province", None, None)]


def test_redelivered_records_count_once(spark):
    env = envelope(spark, ["1,2,3.00", "2,2,4.00"])
    doubled = env.unionByName(env.where("offset = 0"))
    assert valid_orders(doubled).count() == 2


def test_ratings_parse(spark):
    lines = ["1::2::3::100", " 1::2::3.5::100\t", "1::2::3", "1::2::3::100::5", "1\t2\t3\t100", "a::2::3::1",
             "1::2::x::1", "", "1::2::3::1.5", "01::02::4::7"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = [tuple(r) for r in parse_ratings(df).orderBy("line_id").collect()]
    assert got == [(0, "1", "2", 3.0, 100), (1, "1", "2", 3.5, 100), (9, "01", "02", 4.0, 7)]


def test_access_log_field_counts(spark):
    ten = 'a - - [01/Mar/2026:08:07:22 +0800] "GET /x HTTP/1.1" 200 1'
    eleven = ten + ' "-"'
    lines = [ten, eleven, "\t " + eleven + " agent x  \r", "", None]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = [tuple(r) for r in parse_access_log(df).orderBy("line_id").collect()]
    assert got == [(1, "a", "/x", '"-"'), (2, "a", "/x", '"-"')]


def test_sessions_split_after_gap(spark):
    base = datetime.datetime(2026, 3, 1, 0, 0, tzinfo=UTC)
    minutes = [0, 30, 60, 90, 121, 121, 300]  # 30-minute gaps join; 31 minutes splits
    hot = [("hot", base + datetime.timedelta(minutes=m)) for m in minutes]
    steady = [("steady", base + datetime.timedelta(minutes=20 * i)) for i in range(20)]
    df = spark.createDataFrame(hot + steady, "ip string, ts timestamp")
    got = sorted((r.ip, r.session_start.hour * 60 + r.session_start.minute, r.requests)
                 for r in sessionize(df, "ip", "ts").collect())
    assert got == [("hot", 0, 4), ("hot", 121, 2), ("hot", 300, 1), ("steady", 0, 20)]


def test_payload_items(spark):
    escaped = ("x data='{\\\"data\\\": [{\\\"detail\\\": \\\"{\\\\\\\"a\\\\\\\": \\\\\\\"view\\\\\\\", "
               "\\\\\\\"i\\\\\\\": \\\\\\\"7\\\\\\\"}\\\"}, {\\\"other\\\": 1}, "
               "{\\\"detail\\\": {\\\"a\\\": \\\"pay\\\"}}], \\\"uid\\\": 1}' took=1ms")
    lines = [escaped, "no quote here", "x data='{\\\"data\\\": [{\\\"detail", "x data='{\\\"data\\\": []}'"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = [tuple(r) for r in payload_items(df).orderBy("line_id", "item").collect()]
    assert got == [(0, 0, "view", "7"), (0, 2, "pay", None)]


def test_event_fields_invalid_json(spark):
    lines = ['{"id": 5, "type": "Push", "public": true, "created_at": "2026-03-01T00:00:00Z"}',
             '{"id": "6", "type": "Push", "public": "true"', "not json", '[1, 2]']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = [tuple(r) for r in event_fields(df).orderBy("line_id").collect()]
    assert got[0] == (0, "5", "Push", "true", "2026-03-01T00:00:00Z")
    assert all(r[1:] == (None, None, None, None) for r in got[1:])


def test_scores_parse(spark):
    lines = ["qa 90", "QA 80", "qa  70 ", "qa\t60", "qa 1.5", "qa -3", "qa 1 2", "qa", ""]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = sorted(tuple(r) for r in parse_scores(df).collect())
    assert got == [("QA", 80), ("qa", -3), ("qa", 60), ("qa", 70), ("qa", 90)]
