"""Row numbers within a key, spread over many tasks however large a key is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 256


def ranked(rows: DataFrame, keys: list[str], coarse: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """``rows`` with ``name``, the row's number from 0 within ``keys``.

    Rows are ordered by ``coarse`` (columns with few values), then by one of
    ``BLOCKS`` hash blocks, then by ``order``. Only blocks are numbered inside
    one task; their starts are running sums over the block counts, at most
    ``BLOCKS`` rows for each value of ``keys`` and ``coarse``. Null keys form a
    key of their own. ``rows`` is read twice: pass a stored table if it is
    costly to make. Rows equal in all of ``order`` are numbered in any order.
    """
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(BLOCKS)).cast("int"))
    cell = [*keys, *coarse, "_block"]
    before = Window.partitionBy(*keys).orderBy(*coarse, "_block").rowsBetween(Window.unboundedPreceding, -1)
    # Structs with nulls in the same places are equal. Join and window share the column, so rows move once.
    starts = (blocked.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"))
              .select(F.struct(*cell).alias("_cell"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_cell").orderBy(*order)
    return (blocked.withColumn("_cell", F.struct(*cell)).join(starts, "_cell")
            .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
            .drop("_start", "_block", "_cell"))
