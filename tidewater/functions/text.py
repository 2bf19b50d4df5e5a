"""Text cleaning and splitting as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set Java's String.trim removes at both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# White space between words: space, tab, line feed, carriage return, form feed
# and vertical tab (Java regular-expression syntax).
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove every character U+0000..U+0020 at both ends; inner text untouched."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_nonblank(c: Column | str) -> Column:
    """True for a non-null value holding something besides U+0000..U+0020."""
    col = _col(c)
    return col.isNotNull() & (F.length(strip_controls(col)) > 0)


def split_words(c: Column | str) -> Column:
    """Array of maximal runs of non-white-space characters; no empty tokens."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN), lambda t: F.length(t) > 0)


def split_fields(c: Column | str, pattern: str) -> Column:
    """Split on a regular expression, keeping trailing empty fields."""
    return F.split(_col(c), pattern, -1)


def lower_unicode(c: Column | str) -> Column:
    """Lower-case by the Unicode mapping, after removing backslashes."""
    return F.lower(F.replace(_col(c), F.lit("\\"), F.lit("")))


def code_points(c: Column | str) -> Column:
    """Number of Unicode code points (an emoji counts one)."""
    return F.char_length(_col(c))
