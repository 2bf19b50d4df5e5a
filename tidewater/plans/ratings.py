"""Ratings jobs over raw ``user::movie::rating::epoch_seconds`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.functions.estimates import distinct_estimate
from tidewater.functions.numbers import DIGITS_TEXT, parse_decimal, parse_integer, rounded_mean
from tidewater.functions.text import strip_controls
from tidewater.operators.columns import with_computed
from tidewater.operators.cooccurrence import shared_groups
from tidewater.operators.ranking import group_top_n, top_k
from tidewater.session import load_table, materialize, new_run_dir
from tidewater.sources.files import scan_parquet, write_parquet

RATINGS_CSV_SCHEMA = StructType([
    StructField("userId", StringType(), True),
    StructField("movieId", StringType(), True),
    StructField("rating", DoubleType(), True),
    StructField("timestamp", LongType(), True),
])

# Exact decimal form of a rating, for exact sums and means.
RATING_DECIMAL = "decimal(38,6)"

RATINGS_VIEW = "ratings"

# Count and rounded mean per movie above a threshold, in SQL over the view.
# The mean is rounded half away from zero with integral division on the
# exact decimal sum.
MOVIE_RATING_STATS_SQL = """
SELECT movie_id,
       count(*) AS rating_cnt,
       signum(sum(rating_exact))
         * ((abs(sum(rating_exact)) * 200 + count(*)) div (2 * count(*))) / 100.0 AS rating_avg
FROM {view}
GROUP BY movie_id
HAVING count(*) > {min_count}
"""


def parse_ratings(lines: DataFrame, keep_exact: bool = False) -> DataFrame:
    """``line_id, user_id, movie_id, rating, ts`` of well-formed lines.

    A line is kept only with exactly 4 fields, digit-only user and movie ids,
    a decimal rating (half stars kept) and an integer time.
    """
    f = F.split(strip_controls("line"), "::", -1)
    rows = with_computed(lines.select("line_id", "line"), f=f).where(F.size("f") == 4)
    parsed = rows.select(
        "line_id",
        F.col("f")[0].alias("user_id"), F.col("f")[1].alias("movie_id"),
        parse_decimal(F.col("f")[2]).alias("rating"),
        parse_integer(F.col("f")[3]).alias("ts"),
        parse_decimal(F.col("f")[2], RATING_DECIMAL).alias("rating_exact"))
    kept = parsed.where(F.col("user_id").rlike(DIGITS_TEXT) & F.col("movie_id").rlike(DIGITS_TEXT)
                        & F.col("rating").isNotNull() & F.col("rating_exact").isNotNull()
                        & F.col("ts").isNotNull())
    return kept if keep_exact else kept.drop("rating_exact")


def _ratings(spark: SparkSession, tables_dir: str, keep_exact: bool = False) -> DataFrame:
    return parse_ratings(load_table(spark, tables_dir, "rating_lines"), keep_exact)


def parse_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ratings."""
    return _ratings(spark, tables_dir)


def movie_stats(ratings: DataFrame, min_count: int) -> DataFrame:
    """``movie_id, rating_cnt, rating_avg`` for movies rated more than ``min_count`` times."""
    stats = (ratings.groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("rating_cnt"), F.sum("rating_exact").alias("_total"),
                  F.count("rating_exact").alias("_n")))
    return (stats.where(F.col("rating_cnt") > min_count)
            .select("movie_id", "rating_cnt", rounded_mean("_total", "_n", 2).alias("rating_avg")))


def top_rated_movies(spark: SparkSession, tables_dir: str, min_count: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies among those with more than ``min_count``
    ratings, by count, then rounded mean, then movie id as text."""
    stats = movie_stats(_ratings(spark, tables_dir, keep_exact=True), min_count)
    return top_k(stats, [F.col("rating_cnt").desc(), F.col("rating_avg").desc(),
                         F.col("movie_id").asc()], k)


def movie_rating_stats(spark: SparkSession, tables_dir: str, min_count: int = 1000) -> DataFrame:
    """The same statistics answered by SQL over a registered view."""
    _ratings(spark, tables_dir, keep_exact=True).createOrReplaceTempView(RATINGS_VIEW)
    return spark.sql(MOVIE_RATING_STATS_SQL.format(view=RATINGS_VIEW, min_count=int(min_count)))


def movie_distinct_raters_approx(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct raters per movie, from the ``2^lg_k`` smallest hashes of its raters.

    Movies with fewer raters are counted exactly; for others the standard error is 0.8
    per cent at lg_k = 14. State per movie is bounded.
    """
    return (_ratings(spark, tables_dir).groupBy("movie_id")
            .agg(distinct_estimate("user_id", lg_k).alias("raters")))


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every movie the ``k`` movies that share most of its raters.

    ``score`` is the share of users who rated both movies among those who rated either.
    """
    rated = materialize(_ratings(spark, tables_dir).select("user_id", "movie_id").distinct(), "rated-movies")
    raters = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = shared_groups(rated, "user_id", "movie_id")
    scored = (pairs.join(raters.toDF("a", "of_a"), "a").join(raters.toDF("b", "of_b"), "b")
              .withColumn("score", F.col("common") / (F.col("of_a") + F.col("of_b") - F.col("common"))))
    # Every pair counts for both of its movies.
    both = scored.select(F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_id")),
                                           F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_id")))).alias("m"),
                         "common", "score").select("m.*", "common", "score")
    ranked = group_top_n(both, ["movie_id"], [F.col("score").desc(), F.col("common").desc(), F.col("similar_id").asc()],
                         k, "place")
    return ranked.select("movie_id", F.col("place").cast("int").alias("place"), "similar_id", "common", "score")


def ratings_parquet_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed ratings to a new Parquet folder and read them back by path."""
    target = out_dir or new_run_dir(spark, "ratings-parquet")
    write_parquet(_ratings(spark, tables_dir), target)
    return scan_parquet(spark, target)


def ratings_as_delimited_rows(ratings: DataFrame) -> DataFrame:
    """Parsed ratings as user, movie, rating, time columns for a delimited file."""
    return ratings.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"),
                          "rating", F.col("ts").alias("timestamp"))


# Reference SQL (DuckDB dialect). Means are rounded half away from zero in
# integer arithmetic on the exact decimal sum.
PARSED_RATINGS = r"""
parsed AS (
  SELECT line_id, f[1] AS user_id, f[2] AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
         CAST(f[4] AS BIGINT) AS ts, CAST(f[3] AS DECIMAL(18, 6)) AS rating_exact
  FROM (SELECT line_id,
               string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '::') AS f
        FROM rating_lines)
  WHERE len(f) = 4 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^[0-9]+$')
    AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[4], '^[+-]?[0-9]+$'))
"""

PARSE_RATINGS_SQL = f"WITH {PARSED_RATINGS} SELECT line_id, user_id, movie_id, rating, ts FROM parsed"

MOVIE_STATS = f"""{PARSED_RATINGS},
stats AS (
  SELECT movie_id, rating_cnt,
         sign(s) * ((2 * abs(s) + rating_cnt * 10000) // (2 * rating_cnt * 10000)) / 100.0 AS rating_avg
  FROM (SELECT movie_id, count(*) AS rating_cnt, CAST(sum(rating_exact) * 1000000 AS HUGEINT) AS s
        FROM parsed GROUP BY movie_id))
"""

MOVIE_RATING_STATS_ORACLE_SQL = f"WITH {MOVIE_STATS} SELECT * FROM stats WHERE rating_cnt > 1000"

TOP_RATED_MOVIES_SQL = (f"WITH {MOVIE_STATS} SELECT * FROM stats WHERE rating_cnt > 1000 "
                        "ORDER BY rating_cnt DESC, rating_avg DESC, movie_id LIMIT 10")

SIMILAR_MOVIES_SQL = f"""WITH {PARSED_RATINGS},
rated AS (SELECT DISTINCT user_id, movie_id FROM parsed),
raters AS (SELECT movie_id, count(*) AS n FROM rated GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (
  SELECT p.*, common::DOUBLE / (x.n + y.n - common) AS score
  FROM pairs p JOIN raters x ON x.movie_id = p.movie_id JOIN raters y ON y.movie_id = p.similar_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, common DESC, similar_id)::INTEGER AS place,
       similar_id, common, score
FROM scored QUALIFY place <= 10
"""
