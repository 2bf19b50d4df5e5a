"""Derived columns that are computed once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, each computed once per row.

    Spark moves filters below plain columns and repeats a column's expression at
    every place that names it. It doesn't move them below a generated row, so use this for
    costly expressions, such as splitting a line, that several filters and columns share.
    """
    made = F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    return df.select("*", F.inline(made))
