"""Text jobs: word counts, top words, tokens, line cleaning, routed and
versioned outputs."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import code_points, lower_unicode, split_words, strip_controls
from tidewater.operators.layout import with_bucket, write_routed
from tidewater.operators.ranking import top_k
from tidewater.operators.text import nonblank, tokenize, word_count
from tidewater.operators.udf import map_partitions
from tidewater.session import load_table, new_run_dir
from tidewater.sources import wide_column
from tidewater.sources.files import write_pairs_as_text


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "word_lines")


def parse_count_lines(df: DataFrame) -> DataFrame:
    """Read back ``(word,count)`` text lines; the count follows the last comma."""
    # Words may hold line separators other than the newline.
    pair = r"(?s)^\((.*),([0-9]+)\)\z"
    m, n = F.regexp_extract("value", pair, 1), F.regexp_extract("value", pair, 2)
    return df.select(m.alias("word"), n.cast("bigint").alias("count"))


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every word of ``word_lines.line`` and save ``(word,count)`` lines.

    The counts are written to a new folder whose name ends with the run time
    in milliseconds; the result is read back from that folder.
    """
    counts = word_count(_lines(spark, tables_dir), "line")
    target = out_dir or new_run_dir(spark, "word-count")
    write_pairs_as_text(counts, "word", "count", target)
    return parse_count_lines(spark.read.text(target))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count`` over all lines, without saving."""
    return word_count(_lines(spark, tables_dir), "line")


def top_words(spark: SparkSession, tables_dir: str, k: int = 3, ties_descending: bool = False) -> DataFrame:
    """The ``k`` most frequent words; ties by word in code-point order
    (ascending, or descending with ``ties_descending``)."""
    tie = F.col("word").desc() if ties_descending else F.col("word").asc()
    return top_k(word_counts(spark, tables_dir), [F.col("count").desc(), tie], k)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence: ``line_id, position, token``."""
    return tokenize(_lines(spark, tables_dir), "line", keep=("line_id",))


def nonblank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines holding something besides U+0000..U+0020, unchanged."""
    return nonblank(_lines(spark, tables_dir), "line").select("line_id", "line")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, lower-cased (backslashes removed) and measured form of each line."""
    lines = _lines(spark, tables_dir).where(F.col("line").isNotNull())
    trimmed = strip_controls("line")
    return lines.select("line_id", trimmed.alias("trimmed"),
                        lower_unicode(trimmed).alias("lowered"),
                        code_points(trimmed).cast("int").alias("length"))


def routed_word_outputs(spark: SparkSession, tables_dir: str, n: int = 4,
                        out_dir: str | None = None) -> DataFrame:
    """Word counts routed to ``n`` outputs by word length modulo ``n``.

    Each bucket is written to its own sub-folder; the result is read back
    with the bucket recovered from the folder name.
    """
    counts = with_bucket(word_counts(spark, tables_dir), F.pmod(code_points("word"), F.lit(n)))
    target = out_dir or new_run_dir(spark, "routed-words")
    write_routed(counts, "bucket", target)
    back = spark.read.parquet(target)
    return back.select("word", "count", F.col("bucket").cast("int").alias("bucket"))


def wide_column_word_counts(spark: SparkSession, tables_dir: str, runs: int = 2,
                            table_dir: str | None = None) -> DataFrame:
    """Store word counts as versioned cells (``info:count``) ``runs`` times and
    scan the newest version of every cell."""
    counts = word_counts(spark, tables_dir)
    target = table_dir or new_run_dir(spark, "word-cells")
    for version in range(1, runs + 1):
        wide_column.put_cells(wide_column.to_cells(counts, "word", "info", ["count"], version), target)
    return wide_column.scan_latest(spark, target)


def fold_word(word: str) -> str:
    """The form that readers take for the same word: compatibility composition, full case folding, and
    composition again, since folding can take letters apart."""
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", word).casefold())


def _fold_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(word=batch["word"].map(fold_word))


def folded_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and spellings of each word, whatever its case, accent encoding or ligatures.

    Words are counted as written first, so the user function sees each spelling once.
    """
    folded = map_partitions(word_counts(spark, tables_dir), _fold_words, "word string, count long")
    return folded.groupBy("word").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("spellings"))


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word the lines that hold it, how often, and how much it tells about each of them.

    ``weight`` is the count in the line times the logarithm of all lines with words over
    the lines that hold the word.
    """
    lines = _lines(spark, tables_dir).where(F.exists(split_words("line"), lambda word: F.lit(True)))
    counts = (tokenize(lines, "line", keep=("line_id",)).groupBy(F.col("token").alias("word"), "line_id")
              .agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.agg(F.count(F.lit(1)).alias("all_lines"))
    weight = F.col("count") * F.ln(F.col("all_lines") / F.col("lines"))
    return (counts.join(spread.join(F.broadcast(total)), "word")
            .select("word", "line_id", "count", "lines", weight.alias("weight")))


# Reference SQL (DuckDB dialect) over tables registered as views by name;
# tests compare the jobs above with these.
WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+')) AS word
      FROM word_lines WHERE line IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""

TOP_WORDS_SQL = WORD_COUNTS_SQL + "ORDER BY count DESC, word ASC LIMIT 3"

TOKENS_SQL = r"""
SELECT line_id, unnest(range(len(t)))::INTEGER AS position, unnest(t) AS token
FROM (SELECT line_id, list_filter(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+'), lambda x: x <> '') AS t
      FROM word_lines WHERE line IS NOT NULL)
"""

NONBLANK_LINES_SQL = r"""
SELECT line_id, line FROM word_lines
WHERE line IS NOT NULL AND regexp_matches(line, '[^\x00-\x20]')
"""

CLEAN_LINES_SQL = r"""
SELECT line_id, trimmed, lower(replace(trimmed, '\', '')) AS lowered, length(trimmed)::INTEGER AS length
FROM (SELECT line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
      FROM word_lines WHERE line IS NOT NULL)
"""

ROUTED_WORDS_SQL = ("SELECT word, count, (length(word) % 4)::INTEGER AS bucket FROM ("
                    + WORD_COUNTS_SQL + ")")

SEARCH_INDEX_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
counts AS (SELECT token AS word, line_id, count(*) AS count FROM tokens GROUP BY token, line_id)
SELECT word, line_id, count, count(*) OVER (PARTITION BY word) AS lines,
       count * ln((SELECT count(DISTINCT line_id) FROM tokens)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""
