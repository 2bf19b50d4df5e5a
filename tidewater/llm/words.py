"""Words as the corpus operators see them: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
_GAP = r"[ \x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Array of the words of ``text``; empty for null and blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _GAP))


def word_chars(text: Column) -> Column:
    """Code points of ``text`` that belong to words."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), _GAP, "")).cast("long")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]
