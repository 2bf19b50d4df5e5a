"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default)."""
    return (df.select(*cols) if cols else df).distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
