"""Strict number parsing and exact rounding.

Casting text with ``try_cast`` alone would accept blanks around digits and
exponent forms; these helpers first require the exact shape, then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer, optional sign, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Plain decimal number: digits with an optional fraction, optional sign.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Non-empty run of ASCII digits.
DIGITS_TEXT = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer value of text that is exactly an optionally signed integer."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast(type_name))


def parse_decimal(c: Column | str, type_name: str = "double") -> Column:
    """Number value of text that is exactly a plain decimal number."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(type_name))


def rounded_mean(total: str, count: str, scale: int = 2) -> Column:
    """``total / count`` rounded to ``scale`` decimals, halves away from zero.

    ``total`` must be an exact decimal sum. Integral division keeps the
    rounding exact; dividing first and rounding the quotient would not be.
    """
    factor = 10 ** scale
    magnitude = F.expr(f"(abs({total}) * {2 * factor} + {count}) div (2 * {count})")
    return F.when(F.col(count) > 0, F.signum(F.col(total)) * magnitude / F.lit(float(factor)))


def exact_decimal(c: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """Decimal form of a double as written (shortest repr), for exact sums."""
    return _col(c).cast(f"decimal({precision},{scale})")
