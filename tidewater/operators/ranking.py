"""Sorting, top-k and bounded per-group rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, *orders: Column | str) -> DataFrame:
    """Total order on one or more keys (a range-partitioned sort)."""
    return df.orderBy(*orders)


def top_k(df: DataFrame, orders: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``orders``; plans as a per-partition top-k merge
    (TakeOrderedAndProject) instead of a full sort."""
    return df.orderBy(*orders).limit(k)


def group_top_n(df: DataFrame, keys: Sequence[str], orders: Sequence[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows of each group; ties take separate places.

    ``row_number`` with a ``<= n`` filter plans as WindowGroupLimit, which
    trims every group to ``n`` rows before and after the shuffle, so a hot
    group never ships more than ``n`` rows per map task.
    """
    window = Window.partitionBy(*keys).orderBy(*orders)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= n))


def group_top_n_list(df: DataFrame, key: str, value: str, n: int, out_col: str,
                     tie_breaker: Sequence[Column] = ()) -> DataFrame:
    """``(key, [n largest values, descending])`` built from ``group_top_n``,
    so no whole group is ever collected."""
    ranked = group_top_n(df, [key], [F.col(value).desc(), *tie_breaker], n, "_pos")
    return (ranked.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.col(value)))).alias("_items"))
            .select(key, F.transform("_items", lambda item: item[value]).alias(out_col)))
