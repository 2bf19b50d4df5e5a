"""Order jobs over the message-log envelope (``key, value, topic, partition,
offset, timestamp, timestampType``).

A record is identified by ``(topic, partition, offset)``; redelivered copies
are exact duplicates and count once. The value is ``orderId,provinceId,amount``
as UTF-8 text. The same parsing serves batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT
from tidewater.functions.text import strip_controls
from tidewater.functions.times import (DAY_MS, local_day_key, local_millis, local_time_text, millis_to_local_midnight,
                                       parse_offset_minutes)
from tidewater.operators.aggregates import fold_sum, fold_sum_tree, merge_moments, moments
from tidewater.operators.columns import with_computed
from tidewater.operators.joins import join_anti_shuffle
from tidewater.session import load_table, materialize, new_run_dir

RECORD_KEY = ["topic", "partition", "offset"]

# Amounts are summed as exact cents; they carry at most two decimals.
AMOUNT_DECIMAL = "decimal(38,2)"

# A comma with the characters U+0000 to U+0020 around it.
FIELD_BREAK = r"[\x00-\x20]*,[\x00-\x20]*"

ORDER_COLUMNS = ["topic", "partition", "offset", "order_id", "province_id", "amount", "event_time"]


def dedupe_records(envelope: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies are identical."""
    return envelope.dropDuplicates(RECORD_KEY)


def _decoded(value: Column) -> Column:
    return F.make_valid_utf8(value.cast("string"))


def classify_orders(envelope: DataFrame) -> DataFrame:
    """Parse every record; valid ones get typed fields, others a ``reason``.

    Value text: decode as UTF-8, trim blanks at both ends, drop trailing
    commas, split on ','. Valid only with exactly three fields, each trimmed:
    any order id, a base-10 integer province and a finite decimal amount.
    """
    staged = with_computed(envelope, _text=F.rtrim(strip_controls(_decoded(F.col("value"))), F.lit(",")))
    # White space around commas goes with them.
    staged = with_computed(staged, _f=F.split(strip_controls("_text"), FIELD_BREAK, -1))
    province_text, amount_text = F.col("_f")[1], F.col("_f")[2]
    reason = (F.when(F.col("value").isNull(), "null value")
              .when(F.length("_text") == 0, "blank value")
              .when(F.size("_f") != 3, "field count")
              .when(~province_text.rlike(INTEGER_TEXT) | province_text.try_cast("int").isNull(),
                    "bad province")
              .when(~amount_text.rlike(DECIMAL_TEXT) | amount_text.try_cast(AMOUNT_DECIMAL).isNull(),
                    "bad amount"))
    valid = reason.isNull()
    return staged.select(
        *envelope.columns, reason.alias("reason"),
        F.when(valid, F.col("_f")[0]).alias("order_id"),
        F.when(valid, province_text.try_cast("int")).alias("province_id"),
        F.when(valid, amount_text.try_cast("double")).alias("amount"),
        F.when(valid, amount_text.try_cast(AMOUNT_DECIMAL)).alias("amount_exact"),
        F.col("timestamp").alias("event_time"))


def valid_orders(envelope: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Valid orders of distinct records.

    Redelivered copies are byte-identical, so records are parsed and
    filtered map-side first and only valid orders, with just the columns
    needed, cross the deduplicating shuffle.
    """
    cols = ORDER_COLUMNS + (["amount_exact"] if keep_exact else [])
    orders = classify_orders(envelope).where(F.col("reason").isNull()).select(*cols)
    return orders.dropDuplicates(RECORD_KEY)


def province_totals_of(orders: DataFrame) -> DataFrame:
    """``province_id, amt_total``: exact decimal sum per province, as double."""
    return (orders.groupBy("province_id")
            .agg(F.sum("amount_exact").cast("double").alias("amt_total")))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "order_feed")


def parse_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed valid orders; rejected distinct records go to a quarantine folder.

    Both outputs come from one pass: records are written once, partitioned
    by ``status`` (``valid`` or ``rejected``, the latter with raw value and
    reason); the valid partition is read back as the result.
    """
    target = out_dir or new_run_dir(spark, "orders-parsed")
    classified = classify_orders(dedupe_records(_feed(spark, tables_dir)))
    out = classified.select(
        *ORDER_COLUMNS, "value", "reason",
        F.when(F.col("reason").isNull(), "valid").otherwise("rejected").alias("status"))
    out.write.partitionBy("status").parquet(target)
    written = spark.read.schema(out.schema).parquet(target)
    return written.where("status = 'valid'").select(*ORDER_COLUMNS)


def quarantine_path(parsed_dir: str) -> str:
    """Folder holding the rejected records of a ``parse_orders`` run."""
    return f"{parsed_dir}/status=rejected"


def order_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rejected records per reason, with one sample raw value each.

    A data-quality report over the same classification that feeds the
    quarantine folder of ``parse_orders``.
    """
    rejected = classify_orders(dedupe_records(_feed(spark, tables_dir))).where(F.col("reason").isNotNull())
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.make_valid_utf8(F.col("value").cast("string"))).alias("sample_value"))


def province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact order total per province over distinct valid records."""
    return province_totals_of(valid_orders(_feed(spark, tables_dir), keep_exact=True))


def order_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record once, with all envelope columns."""
    return dedupe_records(_feed(spark, tables_dir))


def order_time_labels(spark: SparkSession, tables_dir: str, zone: str = "UTC+08:00") -> DataFrame:
    """Local time text, day key and milliseconds to local midnight per record."""
    offset = parse_offset_minutes(zone)
    records = dedupe_records(_feed(spark, tables_dir).select(*RECORD_KEY, "timestamp"))
    return records.select(*RECORD_KEY,
                          local_time_text("timestamp", offset).alias("time_text"),
                          local_day_key("timestamp", offset).alias("day_key"),
                          millis_to_local_midnight("timestamp", offset).alias("ms_to_midnight"))


def order_amount_total(spark: SparkSession, tables_dir: str, tree_fan_in: int | None = None) -> DataFrame:
    """One row: exact sum of all valid distinct order amounts (0 when none).

    With ``tree_fan_in`` the fold merges partial sums in an extra level of
    that many buckets before the final sum.
    """
    orders = valid_orders(_feed(spark, tables_dir), keep_exact=True)
    if tree_fan_in:
        total = fold_sum_tree(orders, F.col("amount_exact"), "total_amount", tree_fan_in)
    else:
        total = fold_sum(orders, F.col("amount_exact"), "total_amount")
    return total.select(
        F.col("total_amount").cast("double").alias("total_amount"))


def order_amount_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of amount per province.

    ``percentile_approx`` keeps a bounded sketch per province and returns
    values that occur in the data, within ``1/accuracy`` of the exact rank.
    """
    orders = valid_orders(_feed(spark, tables_dir))
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (orders.groupBy("province_id").agg(q.alias("_q"))
            .select("province_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# Reference SQL (DuckDB dialect).
DISTINCT_RECORDS = """
records AS (SELECT DISTINCT * FROM order_feed)
"""

CLASSIFIED_ORDERS = DISTINCT_RECORDS + r""",
split AS (
  SELECT *, list_transform(string_split(t, ','),
                           lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM (SELECT *, regexp_replace(regexp_replace(decode(value), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                 ',+$', '') AS t
        FROM records)),
valid AS (
  SELECT topic, "partition", "offset", f[1] AS order_id, CAST(f[2] AS INTEGER) AS province_id,
         CAST(f[3] AS DOUBLE) AS amount, "timestamp" AS event_time,
         CAST(f[3] AS DECIMAL(18, 2)) AS amount_exact
  FROM split
  WHERE value IS NOT NULL AND t <> '' AND len(f) = 3
    AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
"""

PARSE_ORDERS_SQL = (f"WITH {CLASSIFIED_ORDERS} SELECT topic, \"partition\", \"offset\", order_id, "
                    "province_id, amount, event_time FROM valid")

PROVINCE_TOTALS_SQL = (f"WITH {CLASSIFIED_ORDERS} SELECT province_id, CAST(sum(amount_exact) AS DOUBLE) "
                       "AS amt_total FROM valid GROUP BY province_id")

ORDER_AMOUNT_TOTAL_SQL = (f"WITH {CLASSIFIED_ORDERS} SELECT CAST(coalesce(sum(amount_exact), 0) AS DOUBLE) "
                          "AS total_amount FROM valid")

ORDER_FEED_DEDUP_SQL = f"WITH {DISTINCT_RECORDS} SELECT * FROM records"

ORDER_TIME_LABELS_SQL = f"""WITH {DISTINCT_RECORDS}
SELECT topic, "partition", "offset",
       strftime(make_timestamp(epoch_us("timestamp") + 28800000000), '%Y/%m/%d %H:%M:%S') AS time_text,
       strftime(make_timestamp(epoch_us("timestamp") + 28800000000), '%Y%m%d') AS day_key,
       86400000 - ((epoch_us("timestamp") // 1000 + 28800000) % 86400000) AS ms_to_midnight
FROM records
"""

ORDER_REJECTS_BY_REASON_SQL = "WITH " + DISTINCT_RECORDS + r""",
texts AS (
  SELECT value, regexp_replace(regexp_replace(decode(value), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                               ',+$', '') AS t
  FROM records),
split AS (
  SELECT value, t, list_transform(string_split(t, ','),
                                   lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM texts),
reasons AS (
  SELECT value, CASE
    WHEN value IS NULL THEN 'null value'
    WHEN t = '' THEN 'blank value'
    WHEN len(f) <> 3 THEN 'field count'
    WHEN NOT regexp_matches(f[2], '^[+-]?[0-9]+$') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'bad province'
    WHEN NOT regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         OR TRY_CAST(f[3] AS DECIMAL(18, 2)) IS NULL THEN 'bad amount'
  END AS reason
  FROM split)
SELECT reason, count(*) AS records, min(decode(value)) AS sample_value
FROM reasons WHERE reason IS NOT NULL GROUP BY reason
"""


def order_archive_sorted(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files: int = 16) -> DataFrame:
    """Archive all valid orders in one time order over ``files`` files, numbered from 1.

    Orders are range-partitioned and sorted in parallel. A partition's first
    position is the number of orders in the partitions before it, so numbering
    needs one row per partition, not a single task. Files in name order hold
    the orders in position order.
    """
    keys = ["event_time", "topic", "partition", "offset"]
    # A stated number of ranges keeps Spark from merging small ones into one file.
    placed = (valid_orders(_feed(spark, tables_dir)).repartitionByRange(files, *keys).sortWithinPartitions(*keys)
              .withColumn("_id", F.monotonically_increasing_id()))
    placed = materialize(placed, "orders-sorted")
    # The upper bits of the id are the partition, the lower 33 the row within it.
    part, row = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    archive = (placed.withColumn("_part", part).join(starts, "_part")
               .select((F.col("_start") + row + 1).alias("position"), *keys, "order_id", "province_id", "amount"))
    target = out_dir or new_run_dir(spark, "order-archive")
    archive.repartitionByRange(files, "position").sortWithinPartitions("position").write.parquet(target)
    return spark.read.schema(archive.schema).parquet(target)


def order_amount_profile(spark: SparkSession, tables_dir: str, groups: int = 64) -> DataFrame:
    """Number, range, mean and population standard deviation of all order amounts.

    ``groups`` hash groups are described first, then their descriptions are merged.
    """
    orders = valid_orders(_feed(spark, tables_dir)).withColumn("_group", F.pmod(F.xxhash64(*RECORD_KEY), F.lit(groups)))
    whole = merge_moments(moments(orders, ["_group"], F.col("amount")))
    return whole.select(F.col("n").alias("orders"), F.col("low").alias("amount_min"), F.col("high").alias("amount_max"),
                        F.col("mean").alias("amount_mean"), F.sqrt(F.col("squares") / F.col("n")).alias("amount_stddev"))


def province_sales_trend(spark: SparkSession, tables_dir: str, zone: str = "UTC+08:00") -> DataFrame:
    """Each province's total per local day, its total over seven days, and the change against a week before."""
    minutes = parse_offset_minutes(zone)
    orders = valid_orders(_feed(spark, tables_dir), keep_exact=True)
    number = F.floor(local_millis("event_time", minutes) / DAY_MS).cast("int")
    daily = orders.groupBy("province_id", number.alias("_day")).agg(F.sum("amount_exact").alias("_total"))
    days = Window.partitionBy("province_id").orderBy("_day")
    week_before = F.sum("_total").over(days.rangeBetween(-7, -7))
    return daily.select(
        "province_id", F.date_format(F.date_from_unix_date("_day"), "yyyyMMdd").alias("day"),
        F.col("_total").cast("double").alias("amt_total"),
        F.sum("_total").over(days.rangeBetween(-6, 0)).cast("double").alias("amt_7d"),
        (F.col("_total") - week_before).cast("double").alias("change_7d"))


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that have no line item; both tables are large, so both are shuffled."""
    orders = load_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    lines = load_table(spark, tables_dir, "lineitem").select(F.col("l_orderkey").alias("o_orderkey"))
    return join_anti_shuffle(orders, lines, ["o_orderkey"])


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey)
"""

ORDER_ARCHIVE_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time, topic, "partition", "offset") AS position,
       event_time, topic, "partition", "offset", order_id, province_id, amount
FROM ({PARSE_ORDERS_SQL})
"""

ORDER_AMOUNT_PROFILE_SQL = f"""
SELECT count(*) AS orders, min(amount), max(amount), avg(amount), stddev_pop(amount) FROM ({PARSE_ORDERS_SQL})
"""

PROVINCE_SALES_TREND_SQL = f"""WITH {CLASSIFIED_ORDERS},
daily AS (
  SELECT province_id, CAST(make_timestamp(epoch_us(event_time) + 28800000000) AS DATE) AS d, sum(amount_exact) AS total
  FROM valid GROUP BY province_id, d)
SELECT province_id, strftime(d, '%Y%m%d') AS day, CAST(total AS DOUBLE) AS amt_total,
       CAST((SELECT sum(total) FROM daily w WHERE w.province_id = o.province_id AND w.d BETWEEN o.d - 6 AND o.d) AS DOUBLE)
         AS amt_7d,
       CAST(total - (SELECT sum(total) FROM daily w WHERE w.province_id = o.province_id AND w.d = o.d - 7) AS DOUBLE)
         AS change_7d
FROM daily o
"""
