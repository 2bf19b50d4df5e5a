"""Find a part of a large table's rows by key without moving the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a key's hash that name its place. Places lie 64 to a row, so at most a million rows are broadcast.
PLACE_BITS = 26


def possibly_in(rows: DataFrame, column: str, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is no ``key`` of ``wanted``.

    Use it before a join that would shuffle ``rows`` whole. No wanted row is lost, null keys
    included; few others stay, which the join then drops. Both columns must have one type.
    """
    def place(name: str):
        return F.shiftrightunsigned(F.xxhash64(name), 64 - PLACE_BITS)

    marks = (wanted.select(place(key).alias("_place")).groupBy(F.shiftright("_place", 6).alias("_block"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 AS int))")).alias("_marks")))
    marked = F.expr("shiftrightunsigned(_marks, cast(_place & 63 AS int)) & 1") == 1
    return (rows.withColumn("_place", place(column)).withColumn("_block", F.shiftright("_place", 6))
            .join(F.broadcast(marks), "_block").where(marked).select(*[F.col(f"`{c}`") for c in rows.columns]))
