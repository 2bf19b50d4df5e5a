"""What visitors do over time: history by visitor, returning visitors, click paths and where sessions come from."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.importance import long_run_shares
from tidewater.operators.layout import key_output, output_rows, write_by_output
from tidewater.operators.sequence import paired_with_next
from tidewater.plans.weblog import (MONTHS, PARSED_ACCESS_LOG, SESSION_GAP_SECONDS, TIME_TEXT, VISITOR_SESSIONS_SQL,
                                    parse_access_log, request_instant, sessionize)
from tidewater.session import load_table, new_run_dir


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed access-log rows with their request time; rows without a valid time are left out."""
    rows = parse_access_log(load_table(spark, tables_dir, "access_lines"), keep_time=True)
    return rows.withColumn("ts", request_instant("time_text", "time_zone")).where("ts IS NOT NULL")


def visitor_history_store(spark: SparkSession, tables_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """Store the access log as ``n`` outputs, each visitor in one of them, and count requests per visitor.

    The rows go to ``<out_dir>/rows`` and the number of rows of each output, which shows skew,
    to ``<out_dir>/rows-per-output``.
    """
    target = out_dir or new_run_dir(spark, "visitor-history")
    parsed = parse_access_log(load_table(spark, tables_dir, "access_lines"))
    write_by_output(parsed.withColumn("part_id", key_output(["ip"], n)), "part_id", f"{target}/rows")
    stored = spark.read.parquet(f"{target}/rows")
    output_rows(stored, "part_id", n).coalesce(1).write.parquet(f"{target}/rows-per-output")
    return stored.groupBy("ip", "part_id").agg(F.count(F.lit(1)).alias("requests"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many were there so many days later.

    Each visitor's days are gathered once, as written, and read as dates only then.
    """
    rows = parse_access_log(load_table(spark, tables_dir, "access_lines"), keep_time=True)
    written = rows.where(F.col("time_text").rlike(TIME_TEXT)).select("ip", F.substring("time_text", 2, 11).alias("day"))
    number = F.array_position(F.array(*map(F.lit, MONTHS)), F.substring("day", 4, 3)).cast("int")
    date = F.expr("try_to_date(concat(right(day, 4), '-', lpad(month, 2, '0'), '-', left(day, 2)), 'yyyy-MM-dd')")
    # A visitor has at most one row per day of the log.
    days = written.distinct().withColumn("month", number).select("ip", date.alias("day")).where("day IS NOT NULL")
    visits = days.groupBy("ip").agg(F.collect_set("day").alias("days"))
    since = visits.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return (since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
            .agg(F.count(F.lit(1)).alias("visitors")))


def transitions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``from_url, to_url, transitions``: how often one page follows the other within a session.
    ``requests`` has the columns ``ip``, ``ts``, ``line_id`` and ``url``."""
    pairs = paired_with_next(requests.select("ip", "ts", "line_id", "url"), "ip", F.date_trunc("hour", "ts"),
                             ["ts", "line_id"], ["ts", "url"])
    idle = F.unix_micros("next.ts") - F.unix_micros("this.ts")
    return (pairs.where(idle <= gap_seconds * 1_000_000)
            .groupBy(F.col("this.url").alias("from_url"), F.col("next.url").alias("to_url"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def page_transitions(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often visitors go from one page straight to the next within a session."""
    return transitions(_requests(spark, tables_dir), gap_seconds)


def page_importance(spark: SparkSession, tables_dir: str, follow: float = 0.85) -> DataFrame:
    """How often a visitor who keeps following the usual clicks is on each page, as a share of all steps.

    With probability ``follow`` a step takes one of the page's usual transitions; otherwise, and
    where a page has none, it leads to any page.
    """
    pages = parse_access_log(load_table(spark, tables_dir, "access_lines")).select(F.col("url").alias("node")).distinct()
    clicks = page_transitions(spark, tables_dir).toDF("source", "target", "weight")
    return long_run_shares(pages, clicks, follow).toDF("url", "importance")


def referring_site(referrer: str) -> F.Column:
    """Host (and port) of a referrer field in lower case; '-' when it names none."""
    host = F.regexp_extract(F.replace(F.col(referrer), F.lit('"'), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    lowered = F.translate(host, ascii_uppercase, ascii_lowercase)
    return F.when(host == "", "-").otherwise(lowered)


def traffic_source_report(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions, single-request sessions, requests and visitors by the site that a session came from."""
    requests = _requests(spark, tables_dir).select("ip", "ts", "line_id", "referrer")
    sessions = sessionize(requests, "ip", "ts", gap_seconds, first=["line_id", "referrer"])
    return (sessions.withColumn("source", referring_site("referrer")).groupBy("source")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("requests") == 1).alias("bounces"),
                 F.sum("requests").alias("requests"), F.count_distinct("ip").alias("visitors")))


# Reference SQL (DuckDB dialect).
VISITOR_REQUESTS_SQL = f"WITH {PARSED_ACCESS_LOG} SELECT ip, count(*) AS requests FROM parsed GROUP BY ip"

VISITOR_RETENTION_SQL = f"""WITH {PARSED_ACCESS_LOG},
days AS (
  SELECT DISTINCT ip, CAST(try_strptime(substr(time_text, 2, 11), '%d/%b/%Y') AS DATE) AS day FROM parsed
  WHERE regexp_matches(time_text, '^\\[[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')),
firsts AS (SELECT ip, min(day) AS first_day FROM days WHERE day IS NOT NULL GROUP BY ip)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS visitors
FROM days JOIN firsts USING (ip) WHERE day IS NOT NULL GROUP BY first_day, days_after
"""

TIMED_REQUESTS = VISITOR_SESSIONS_SQL[:VISITOR_SESSIONS_SQL.index("flagged AS")].replace(
    "SELECT ip,", "SELECT ip, line_id, url, referrer,").rstrip().rstrip(",")

PAGE_TRANSITIONS_SQL = f"""{TIMED_REQUESTS},
pairs AS (
  SELECT url, lead(url) OVER w AS next_url, lead(ts) OVER w - ts AS idle
  FROM timed WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, line_id))
SELECT url AS from_url, next_url AS to_url, count(*) AS transitions
FROM pairs WHERE idle <= INTERVAL 30 MINUTE GROUP BY url, next_url
"""

TRAFFIC_SOURCE_SQL = f"""{TIMED_REQUESTS},
flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM timed WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, line_id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS session FROM flagged),
sessions AS (
  SELECT ip, count(*) AS requests, regexp_extract(
           replace(arg_min(referrer, (ts, line_id)), '"', ''), '^.*?://([^/?#]*)', 1, 's') AS host
  FROM numbered GROUP BY ip, session)
SELECT CASE WHEN host = '' THEN '-' ELSE lower(host) END AS source, count(*) AS sessions,
       count(*) FILTER (WHERE requests = 1) AS bounces, CAST(sum(requests) AS BIGINT) AS requests,
       count(DISTINCT ip) AS visitors
FROM sessions GROUP BY source
"""
