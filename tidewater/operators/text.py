"""Word splitting and counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import is_nonblank, split_words


def tokenize(df: DataFrame, col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``position``, ``token``.

    Words are maximal runs of non-white-space characters; case, accents and
    punctuation are kept. Null, empty and blank lines give no rows.
    """
    return df.select(*keep, F.posexplode(split_words(col)).alias("position", "token"))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """``word, count`` over every line; partial counts are combined map-side."""
    words = df.select(F.explode(split_words(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def nonblank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` holds something other than U+0000..U+0020."""
    return df.where(is_nonblank(col))
