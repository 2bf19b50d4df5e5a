"""Versioned wide-column cells kept as a Parquet table.

A cell is ``(row_key, family, qualifier, value, version)`` with binary key
and value. Writes only append; a read keeps the newest version per cell,
so a later write supersedes an earlier one without rewriting old files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

CELL_SCHEMA = StructType([
    StructField("row_key", BinaryType(), False),
    StructField("family", StringType(), False),
    StructField("qualifier", StringType(), False),
    StructField("value", BinaryType(), True),
    StructField("version", LongType(), False),
])


def to_cells(df: DataFrame, key: str, family: str, columns: Sequence[str], version: int) -> DataFrame:
    """One cell per (row, column): the key and values as UTF-8 text bytes."""
    stacked = df.select(
        F.encode(F.col(key).cast("string"), "UTF-8").alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"),
                                     F.encode(F.col(c).cast("string"), "UTF-8").alias("value"))
                            for c in columns])).alias("cell"))
    return stacked.select("row_key", F.lit(family).alias("family"), "cell.qualifier", "cell.value",
                          F.lit(version).cast("long").alias("version"))


def put_cells(cells: DataFrame, path: str) -> None:
    """Append cells to the table at ``path``."""
    cells.select(*CELL_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def scan_latest(spark: SparkSession, path: str) -> DataFrame:
    """Full scan keeping the newest version of every cell, decoded as UTF-8."""
    cells = spark.read.schema(CELL_SCHEMA).parquet(path)
    latest = (cells.groupBy("row_key", "family", "qualifier")
              .agg(F.max_by("value", "version").alias("value")))
    return latest.select(F.col("row_key").cast("string").alias("row_key"), "family", "qualifier",
                         F.col("value").cast("string").alias("value"))
