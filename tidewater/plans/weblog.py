"""Web-log jobs over raw access-log lines.

Line shape: ``ip - - [dd/Mon/yyyy:HH:mm:ss +0800] "METHOD url HTTP/1.1"
status bytes "referrer" "agent..."``. After trimming U+0000..U+0020 at both
ends and splitting on runs of white space, zero-based fields 0, 6 and 10
are the IP, URL and referrer; 3 and 4 hold the local time and its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.estimates import distinct_estimate
from tidewater.functions.text import WHITESPACE_RUN, is_nonblank, strip_controls
from tidewater.operators.columns import with_computed
from tidewater.operators.layout import output_rows, rebalance
from tidewater.operators.ranking import group_top_n, top_k
from tidewater.operators.sets import union_all
from tidewater.session import load_table, new_run_dir
from tidewater.sources.files import write_parquet

MIN_FIELDS = 11

# English month abbreviations used in access-log timestamps, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

SESSION_GAP_SECONDS = 30 * 60


def parse_access_log(lines: DataFrame, keep_time: bool = False) -> DataFrame:
    """``line_id, ip, url, referrer`` for lines with at least 11 fields.

    With ``keep_time`` the raw time fields are kept as ``time_text`` and
    ``time_zone`` for the hourly and session reports.
    """
    fields = F.split(strip_controls("line"), WHITESPACE_RUN)
    parsed = with_computed(lines.select("line_id", "line"), f=fields).where(F.size("f") >= MIN_FIELDS)
    cols = [F.col("line_id"), F.col("f")[0].alias("ip"), F.col("f")[6].alias("url"),
            F.col("f")[10].alias("referrer")]
    if keep_time:
        cols += [F.col("f")[3].alias("time_text"), F.col("f")[4].alias("time_zone")]
    return parsed.select(*cols)


def _parsed(spark: SparkSession, tables_dir: str, keep_time: bool = False) -> DataFrame:
    return parse_access_log(load_table(spark, tables_dir, "access_lines"), keep_time)


def parse_access_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed access-log rows."""
    return _parsed(spark, tables_dir)


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: parsed rows with a non-blank URL."""
    return _parsed(spark, tables_dir).agg(
        F.count_if(is_nonblank("url")).cast("bigint").alias("pv"))


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: exact number of distinct IP texts."""
    return _parsed(spark, tables_dir).agg(F.count_distinct("ip").alias("uv"))


def unique_visitors_approx(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """One row: estimated distinct IPs (about 0.4% error at lg_k = 16), with
    fixed-size, mergeable state per task."""
    return _parsed(spark, tables_dir).agg(distinct_estimate("ip", lg_k).alias("uv"))


def distinct_visitor_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of distinct IP texts."""
    return _parsed(spark, tables_dir).select("ip").distinct()


def referrer_counts(parsed: DataFrame) -> DataFrame:
    """Rows per raw referrer field (quotes and '"-"' kept)."""
    return parsed.groupBy("referrer").agg(F.count(F.lit(1)).alias("count"))


def top_referrers(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """The ``k`` most frequent referrers; ties by referrer text."""
    return top_k(referrer_counts(_parsed(spark, tables_dir)),
                 [F.col("count").desc(), F.col("referrer").asc()], k)


def top_pages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed URLs; ties by URL text."""
    views = _parsed(spark, tables_dir).groupBy("url").agg(F.count(F.lit(1)).alias("views"))
    return top_k(views, [F.col("views").desc(), F.col("url").asc()], k)


def top_referrers_per_page(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """For every URL its ``n`` most frequent referrers, one row per place."""
    pairs = _parsed(spark, tables_dir).groupBy("url", "referrer").agg(F.count(F.lit(1)).alias("count"))
    ranked = group_top_n(pairs, ["url"], [F.col("count").desc(), F.col("referrer").asc()], n)
    return ranked.select("url", F.col("rank").cast("int").alias("rank"), "referrer", "count")


def access_log_report(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Page views, unique visitors and the ``k`` top referrers as metric rows.

    One scan feeds all three: pv and uv come from the same aggregate, the
    referrers from a second aggregate over the same parsed rows.
    """
    parsed = _parsed(spark, tables_dir)
    totals = parsed.agg(F.count_if(is_nonblank("url")).cast("bigint").alias("pv"),
                        F.count_distinct("ip").alias("uv"))
    metrics = totals.select(F.explode(F.array(
        F.struct(F.lit("pv").alias("metric"), F.lit(None).cast("string").alias("item"),
                 F.col("pv").alias("value")),
        F.struct(F.lit("uv").alias("metric"), F.lit(None).cast("string").alias("item"),
                 F.col("uv").alias("value")))).alias("m")).select("m.*")
    referrers = top_k(referrer_counts(parsed), [F.col("count").desc(), F.col("referrer").asc()], k)
    return union_all(metrics, referrers.select(F.lit("referrer").alias("metric"),
                                               F.col("referrer").alias("item"),
                                               F.col("count").alias("value")))


# Request time as written in field 3: '[dd/Mon/yyyy:HH:mm:ss'.
TIME_TEXT = r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Offset as written in field 4: '+0800]'.
ZONE_TEXT = r"^[+-][0-9]{4}\]\z"


def _month_number(abbrev: F.Column) -> F.Column:
    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return months[abbrev]


def local_hour_text(time_text: str) -> F.Column:
    """'yyyy-MM-dd HH' of the local request time, by fixed text positions."""
    col = F.col(time_text)
    month = _month_number(F.substring(col, 5, 3))
    hour = F.format_string("%s-%02d-%s %s", F.substring(col, 9, 4), month,
                           F.substring(col, 2, 2), F.substring(col, 14, 2))
    return F.when(col.rlike(TIME_TEXT) & month.isNotNull(), hour)


def request_instant(time_text: str, time_zone: str) -> F.Column:
    """The request time as an instant: local fields plus the written offset."""
    col, zone = F.col(time_text), F.col(time_zone)
    month = _month_number(F.substring(col, 5, 3))
    offset = F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2))
    instant = F.try_make_timestamp(F.substring(col, 9, 4).cast("int"), month,
                               F.substring(col, 2, 2).cast("int"), F.substring(col, 14, 2).cast("int"),
                               F.substring(col, 17, 2).cast("int"), F.substring(col, 20, 2).cast("int"),
                               offset)
    return F.when(col.rlike(TIME_TEXT) & zone.rlike(ZONE_TEXT) & month.isNotNull(), instant)


def hourly_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct IPs per local hour of the log.

    Two aggregation levels, (hour, ip) then hour, give the distinct count
    with map-side combining at both levels.
    """
    rows = _parsed(spark, tables_dir, keep_time=True).withColumn("hour", local_hour_text("time_text"))
    per_ip = (rows.where(F.col("hour").isNotNull()).groupBy("hour", "ip")
              .agg(F.count_if(is_nonblank("url")).alias("_pv")))
    return per_ip.groupBy("hour").agg(F.sum("_pv").cast("bigint").alias("pv"),
                                      F.count(F.lit(1)).alias("uv"))


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int = SESSION_GAP_SECONDS,
               bucket_seconds: int = 3600, first: list[str] | None = None) -> DataFrame:
    """Sessions per key: a new one starts after more than ``gap_seconds`` idle.

    Two passes keep a hot key from landing whole in one task. First, each
    (key, time bucket) is sessionized on its own, yielding fragments; then
    fragments of a key are merged when the idle time between them is within
    the gap. The second pass sees only fragments, far fewer than rows.
    Output: ``key, session_start, session_end, requests``, and the columns ``first``
    of each session's first row, by time and then by those columns.
    """
    first = first or []
    gap = f"{gap_seconds} seconds 1 microsecond"
    fragments = (events.where(F.col(ts).isNotNull())
                 .withColumn("_bucket", F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds))
                 .groupBy(key, "_bucket", F.session_window(ts, gap).alias("_w"))
                 .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                      F.count(F.lit(1)).alias("_n"), F.min(F.struct(ts, *first)).alias("_lead")))
    # Each fragment spans [first, last + gap]; overlapping spans are one session.
    seconds = ((F.unix_micros("_last") - F.unix_micros("_first") + F.lit(gap_seconds * 1_000_000 + 1))
               .cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    span = F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), seconds)
    sessions = (fragments.groupBy(key, F.session_window("_first", span).alias("_s"))
                .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                     F.sum("_n").alias("requests"), F.min("_lead").alias("_lead")))
    return sessions.select(key, "session_start", "session_end", "requests", *[f"_lead.{c}" for c in first])


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per-IP sessions separated by more than 30 minutes of inactivity."""
    rows = _parsed(spark, tables_dir, keep_time=True)
    events = rows.select("ip", request_instant("time_text", "time_zone").alias("ts"))
    return sessionize(events, "ip", "ts", gap_seconds)


def visitor_ips_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every IP of either log with its number of appearances across both."""
    visitors = _parsed(spark, tables_dir).select("ip")
    fields = F.split(F.col("line"), r"\|", -1)
    hits = (load_table(spark, tables_dir, "hit_lines").select(fields.alias("f"))
            .where(F.size("f") >= 2).select(F.col("f")[1].alias("ip")))
    return union_all(visitors, hits).groupBy("ip").agg(F.count(F.lit(1)).alias("occurrences"))


def rebalance_lines(spark: SparkSession, tables_dir: str, n: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """Spread access-log lines round-robin over ``n`` outputs; rows per output.

    The rows are written as ``n`` Parquet files; each output's row count is
    read back from the files (file names carry the output number).
    """
    target = out_dir or new_run_dir(spark, "rebalanced-lines")
    # The round-robin shuffle already spreads the rows; reading the table as
    # stored keeps each output within one row per input split of the mean.
    lines = load_table(spark, tables_dir, "access_lines")
    write_parquet(rebalance(lines, n), target)
    written = spark.read.parquet(target).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^part-([0-9]+)", 1).cast("int").alias("part_id"))
    return output_rows(written, "part_id", n)


# Reference SQL (DuckDB dialect). PARSED_ACCESS_LOG is a CTE shared by the
# statements below.
PARSED_ACCESS_LOG = r"""
parsed AS (
  SELECT line_id, f[1] AS ip, f[7] AS url, f[11] AS referrer, f[4] AS time_text, f[5] AS time_zone
  FROM (SELECT line_id,
               regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                     '[ \t\n\r\f\x0B]+') AS f
        FROM access_lines)
  WHERE len(f) >= 11)
"""

PARSE_ACCESS_LOG_SQL = f"WITH {PARSED_ACCESS_LOG} SELECT line_id, ip, url, referrer FROM parsed"

PAGE_VIEWS_SQL = (f"WITH {PARSED_ACCESS_LOG} SELECT count(*) FILTER "
                  r"(WHERE url IS NOT NULL AND regexp_matches(url, '[^\x00-\x20]')) AS pv FROM parsed")

UNIQUE_VISITORS_SQL = f"WITH {PARSED_ACCESS_LOG} SELECT count(DISTINCT ip) AS uv FROM parsed"

DISTINCT_VISITOR_IPS_SQL = f"WITH {PARSED_ACCESS_LOG} SELECT DISTINCT ip FROM parsed"

TOP_REFERRERS_SQL = (f"WITH {PARSED_ACCESS_LOG} SELECT referrer, count(*) AS count FROM parsed "
                     "GROUP BY referrer ORDER BY count DESC, referrer LIMIT 6")

TOP_PAGES_SQL = (f"WITH {PARSED_ACCESS_LOG} SELECT url, count(*) AS views FROM parsed "
                 "GROUP BY url ORDER BY views DESC, url LIMIT 10")

TOP_REFERRERS_PER_PAGE_SQL = f"""WITH {PARSED_ACCESS_LOG}
SELECT url, rank::INTEGER AS rank, referrer, count FROM (
  SELECT url, referrer, count,
         row_number() OVER (PARTITION BY url ORDER BY count DESC, referrer) AS rank
  FROM (SELECT url, referrer, count(*) AS count FROM parsed GROUP BY url, referrer))
WHERE rank <= 3
"""

ACCESS_LOG_REPORT_SQL = f"""WITH {PARSED_ACCESS_LOG}
SELECT 'pv' AS metric, NULL::VARCHAR AS item,
       count(*) FILTER (WHERE url IS NOT NULL AND regexp_matches(url, '[^\\x00-\\x20]')) AS value FROM parsed
UNION ALL SELECT 'uv', NULL, count(DISTINCT ip) FROM parsed
UNION ALL SELECT * FROM (SELECT 'referrer', referrer, count(*) AS c FROM parsed
                         GROUP BY referrer ORDER BY c DESC, referrer LIMIT 6)
"""

HOURLY_PV_UV_SQL = f"""WITH {PARSED_ACCESS_LOG}
SELECT strftime(strptime(substr(time_text, 2), '%d/%b/%Y:%H:%M:%S'), '%Y-%m-%d %H') AS hour,
       count(*) FILTER (WHERE url IS NOT NULL AND regexp_matches(url, '[^\\x00-\\x20]')) AS pv,
       count(DISTINCT ip) AS uv
FROM parsed GROUP BY hour
"""

VISITOR_SESSIONS_SQL = f"""WITH {PARSED_ACCESS_LOG},
timed AS (
  SELECT ip, timezone('UTC', strptime(substr(time_text, 2) || ' ' || replace(time_zone, ']', ''),
                                      '%d/%b/%Y:%H:%M:%S %z')) AS ts FROM parsed),
flagged AS (
  SELECT ip, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                      THEN 1 ELSE 0 END AS new_session
  FROM timed WINDOW w AS (PARTITION BY ip ORDER BY ts)),
numbered AS (
  SELECT ip, ts, sum(new_session) OVER (PARTITION BY ip ORDER BY ts
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM numbered GROUP BY ip, sid
"""

VISITOR_IPS_UNION_SQL = f"""WITH {PARSED_ACCESS_LOG}
SELECT ip, count(*) AS occurrences FROM (
  SELECT ip FROM parsed
  UNION ALL
  SELECT string_split(line, '|')[2] AS ip FROM hit_lines WHERE len(string_split(line, '|')) >= 2)
GROUP BY ip
"""
