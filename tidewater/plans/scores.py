"""Per-key score rankings over raw ``key score`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import parse_integer
from tidewater.functions.text import WHITESPACE_RUN, strip_controls
from tidewater.operators.aggregates import group_collect_sorted
from tidewater.operators.ranking import group_top_n, group_top_n_list
from tidewater.session import load_table


def parse_scores(lines: DataFrame) -> DataFrame:
    """``key, score`` of lines with exactly two fields, the second an integer."""
    f = F.split(strip_controls("line"), WHITESPACE_RUN, -1)
    rows = lines.select(f.alias("f")).where(F.size("f") == 2)
    parsed = rows.select(F.col("f")[0].alias("key"), parse_integer(F.col("f")[1], "int").alias("score"))
    return parsed.where(F.col("score").isNotNull() & (F.length("key") > 0))


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_scores(load_table(spark, tables_dir, "score_lines"))


def score_top3(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest scores of each key, one row per place."""
    ranked = group_top_n(_scores(spark, tables_dir), ["key"], [F.col("score").desc()], n)
    return ranked.select("key", F.col("rank").cast("int").alias("rank"), "score")


def score_top3_lists(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest scores of each key as one descending list."""
    return group_top_n_list(_scores(spark, tables_dir), "key", "score", n, "top_scores")


def score_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score of each key in descending order, duplicates kept."""
    return group_collect_sorted(_scores(spark, tables_dir), "key", "score", "scores")


# Reference SQL (DuckDB dialect).
PARSED_SCORES = r"""
parsed AS (
  SELECT f[1] AS key, CAST(f[2] AS INTEGER) AS score
  FROM (SELECT regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                     '[ \t\n\r\f\x0B]+') AS f FROM score_lines)
  WHERE len(f) = 2 AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND f[1] <> '')
"""

SCORE_TOP3_SQL = f"""WITH {PARSED_SCORES}
SELECT key, rank::INTEGER AS rank, score FROM (
  SELECT key, score, row_number() OVER (PARTITION BY key ORDER BY score DESC) AS rank FROM parsed)
WHERE rank <= 3
"""

SCORE_TOP3_LISTS_SQL = f"""WITH {PARSED_SCORES}
SELECT key, list_slice(list_sort(list(score), 'DESC'), 1, 3) AS top_scores FROM parsed GROUP BY key
"""

SCORE_LISTS_SQL = f"WITH {PARSED_SCORES} SELECT key, list_sort(list(score), 'DESC') AS scores FROM parsed GROUP BY key"
