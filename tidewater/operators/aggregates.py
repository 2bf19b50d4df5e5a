"""Grouped aggregates and whole-table folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import rounded_mean


def group_count(df: DataFrame, keys: Sequence[str], out_col: str = "count") -> DataFrame:
    """Rows per key combination; nulls form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def group_sum(df: DataFrame, keys: Sequence[str], value: Column, out_col: str) -> DataFrame:
    """Sum per key with a map-side partial aggregate."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out_col))


def group_rounded_avg(df: DataFrame, keys: Sequence[str], value: Column, out_col: str,
                      scale: int = 2, count_col: str | None = None) -> DataFrame:
    """Exact mean per key rounded to ``scale`` decimals, halves away from zero.

    ``value`` must be a decimal column: the sum is exact and the rounding is
    done by integral division. Null values are ignored; an all-null group
    gives null. With ``count_col`` the group's row count is kept as well.
    """
    aggs = [F.sum(value).alias("_total"), F.count(value).alias("_n")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn(out_col, rounded_mean("_total", "_n", scale)).drop("_total", "_n")


def group_collect_sorted(df: DataFrame, key: str, value: str, out_col: str,
                         descending: bool = True) -> DataFrame:
    """Every value of a key in one sorted list, duplicates kept.

    Values are first counted per (key, value), so the per-key gather holds
    one entry per distinct value (map-side combined), not one per row; the
    list is then expanded from the sorted (value, count) pairs.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    pairs = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))),
                     asc=not descending).alias("_pairs"))
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return pairs.select(key, expanded.alias(out_col))


def fold_sum(df: DataFrame, value: Column, out_col: str) -> DataFrame:
    """Whole-table sum; an empty input gives 0, not null."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).alias(out_col))


def fold_sum_tree(df: DataFrame, value: Column, out_col: str, fan_in: int = 64) -> DataFrame:
    """The same fold with an extra merge level: partial sums per salt bucket,
    then a final sum, so no single task merges every map-side partial."""
    partial = (df.withColumn("_salt", F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(fan_in)))
               .groupBy("_salt").agg(F.sum(value).alias("_part")))
    return partial.agg(F.coalesce(F.sum("_part"), F.lit(0)).alias(out_col))


def moments(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Per key the number of values ``n``, their ``low``, ``high`` and ``mean``, and the sum of the
    ``squares`` of their distances from the mean. Nulls don't count."""
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"), F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count(value)).alias("squares"))


def merge_moments(parts: DataFrame) -> DataFrame:
    """One row that describes all values of ``parts``, which ``moments`` made; few rows are expected.

    Two parts are merged by their means and squared distances, so large values lose no
    precision and a single value has no spread. Without values ``n`` is 0 and the rest null.
    """
    one = "struct<n:bigint,low:double,high:double,mean:double,squares:double>"
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("n"), *[F.col(c).cast("double").alias(c) for c in ("low", "high", "mean", "squares")])))

    def merge(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.when(a["n"] == 0, b).otherwise(F.struct(
            n.alias("n"), F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"),
            (a["mean"] + apart * b["n"] / n).alias("mean"),
            (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"))).cast(one)

    nothing = F.struct(F.lit(0).alias("n"), *[F.lit(None).alias(c) for c in ("low", "high", "mean", "squares")]).cast(one)
    return parts.where("n > 0").agg(ordered.alias("_parts")).select(F.aggregate("_parts", nothing, merge).alias("m")).select("m.*")
