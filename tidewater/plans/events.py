"""JSON event jobs and escaped-JSON log payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json import json_text_fields, strict_object, text_only
from tidewater.operators.columns import with_computed
from tidewater.operators.ranking import top_k
from tidewater.session import load_table

EVENT_FIELDS = ["id", "type", "public", "created_at"]

# UTC creation time written 'yyyy-MM-ddTHH:mm:ssZ'.
CREATED_AT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# An item of a log payload; text fields keep numbers as text.
ITEM_SCHEMA = "detail struct<a: string, i: string>"

# A detail object in quotes. Braces inside its texts don't end it; it may hold objects without further ones.
_PLAIN = r'"[^"]*+"|[^"{}]'
QUOTED_DETAIL = rf'("detail"\s*+:\s*+)"(\{{(?:{_PLAIN}|\{{(?:{_PLAIN})*+\}})*+\}})"'


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "event_json")


def event_fields(events: DataFrame) -> DataFrame:
    """``line_id, id, type, public, created_at`` as text; null for invalid lines."""
    parsed = events.select("line_id", json_text_fields("value", EVENT_FIELDS).alias("j"))
    return parsed.select("line_id", *[F.col(f"j.{c}").alias(c) for c in EVENT_FIELDS])


def json_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level id, type, public flag and creation time of every line, as text."""
    return event_fields(_events(spark, tables_dir))


def event_type_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event ids per (UTC hour of creation, type)."""
    parsed = with_computed(_events(spark, tables_dir), j=strict_object(
        "value", "struct<id: string, type: variant, created_at: string>"))
    fields = parsed.select(text_only("j.type").alias("type"), "j.id", "j.created_at")
    valid = fields.where(F.col("type").isNotNull() & F.col("id").isNotNull()
                         & F.col("created_at").rlike(CREATED_AT_TEXT))
    return (valid.groupBy(F.substring("created_at", 1, 13).alias("hour"), "type")
            .agg(F.count_distinct("id").alias("events")))


def top_actors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` actor logins with the most distinct event ids."""
    schema = "struct<id: string, actor: struct<login: variant>>"
    parsed = with_computed(_events(spark, tables_dir), j=strict_object("value", schema))
    rows = parsed.select(text_only("j.actor.login").alias("login"), "j.id")
    counts = (rows.where(F.col("login").isNotNull() & F.col("id").isNotNull())
              .groupBy("login").agg(F.count_distinct("id").alias("events")))
    return top_k(counts, [F.col("events").desc(), F.col("login").asc()], k)


def payload_items(logs: DataFrame) -> DataFrame:
    """``line_id, item, a, i`` for every payload item that has a detail object.

    The payload is the text between the first and second single quote (to the
    end of the line if there is only one), without backslashes. A detail written as a
    quoted object counts as that object. Each item is read by itself, so an odd one
    costs no others.
    """
    parts = F.split(F.col("line"), "'", 3)
    payload = F.replace(F.get(parts, 1), F.lit("\\"), F.lit(""))
    unquoted = F.regexp_replace(payload, QUOTED_DETAIL, "$1$2")
    parsed = with_computed(logs.select("line_id", "line"), j=strict_object(unquoted, "struct<data: array<string>>"))
    items = parsed.select("line_id", F.posexplode("j.data").alias("item", "d"))
    detail = F.from_json("d", ITEM_SCHEMA)["detail"]
    return (with_computed(items, detail=detail).where(F.col("detail").isNotNull())
            .select("line_id", F.col("item").cast("int").alias("item"), "detail.a", "detail.i"))


def quoted_log_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per detail item of every log line's escaped JSON payload."""
    return payload_items(load_table(spark, tables_dir, "quoted_logs"))


def json_payload_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and distinct ids per action name across all payload items."""
    items = payload_items(load_table(spark, tables_dir, "quoted_logs")).where(F.col("a").isNotNull())
    return items.groupBy(F.col("a").alias("action")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("i").alias("distinct_ids"))


# Reference SQL (DuckDB dialect).
EVENT_FIELDS_SQL = """
SELECT line_id,
       json_extract_string(CASE WHEN ok THEN value END, '$.id') AS id,
       json_extract_string(CASE WHEN ok THEN value END, '$.type') AS type,
       json_extract_string(CASE WHEN ok THEN value END, '$.public') AS public,
       json_extract_string(CASE WHEN ok THEN value END, '$.created_at') AS created_at
FROM (SELECT line_id, value, coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS ok FROM event_json)
"""

EVENT_TYPE_HOURLY_COUNTS_SQL = f"""
SELECT substr(created_at, 1, 13) AS hour, type, count(DISTINCT id) AS events
FROM ({EVENT_FIELDS_SQL}) JOIN (
  SELECT line_id, CASE WHEN json_valid(value) THEN json_type(value, '$.type') END = 'VARCHAR' AS is_text FROM event_json)
  USING (line_id)
WHERE is_text AND id IS NOT NULL
  AND regexp_matches(created_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$')
GROUP BY hour, type
"""

TOP_ACTORS_SQL = """
SELECT login, count(DISTINCT id) AS events FROM (
  SELECT json_extract_string(v, '$.actor.login') AS login, json_type(v, '$.actor.login') AS login_type, json_extract_string(v, '$.id') AS id
  FROM (SELECT CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT' THEN value END AS v
        FROM event_json))
WHERE login IS NOT NULL AND id IS NOT NULL AND login_type = 'VARCHAR'
GROUP BY login ORDER BY events DESC, login LIMIT 10
"""

PAYLOAD_ITEMS = r"""
payloads AS (
  SELECT line_id,
         replace(replace(replace(string_split(line, '''')[2], '\', ''), '"{', '{'), '}"', '}') AS p
  FROM quoted_logs WHERE len(string_split(line, '''')) >= 2),
items AS (
  SELECT line_id, item, d FROM (
    SELECT line_id, unnest(range(CAST(json_array_length(p, '$.data') AS BIGINT)))::INTEGER AS item,
           unnest(CAST(json_extract(p, '$.data') AS JSON[])) AS d
    FROM (SELECT line_id, CASE WHEN json_valid(p) THEN p END AS p FROM payloads)
    WHERE json_type(p, '$.data') = 'ARRAY')
  WHERE json_type(d, '$.detail') = 'OBJECT')
"""

QUOTED_LOG_FLATTEN_SQL = (f"WITH {PAYLOAD_ITEMS} SELECT line_id, item, json_extract_string(d, '$.detail.a') "
                          "AS a, json_extract_string(d, '$.detail.i') AS i FROM items")

JSON_PAYLOAD_ACTIONS_SQL = f"""WITH {PAYLOAD_ITEMS}
SELECT a AS action, count(*) AS items, count(DISTINCT i) AS distinct_ids FROM (
  SELECT json_extract_string(d, '$.detail.a') AS a, json_extract_string(d, '$.detail.i') AS i FROM items)
WHERE a IS NOT NULL GROUP BY a
"""
