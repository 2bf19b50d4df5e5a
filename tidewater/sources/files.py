"""File readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_collection(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Literal rows as a table with an explicit schema (small inputs only)."""
    return spark.createDataFrame(rows, schema)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); gzip and nested folders are read transparently."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def scan_csv_infer(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Delimited file with a header line; column types inferred from the values."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def scan_csv_schema(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Headerless delimited file read with a declared schema (no inference pass)."""
    return spark.read.schema(schema).csv(path, sep=sep, header=False, mode="PERMISSIVE")


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred unless one is declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet folder or file."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a new Parquet folder (fails if it exists)."""
    df.write.mode("errorifexists").parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Write a new delimited-text folder."""
    df.write.mode("errorifexists").csv(path, sep=sep, header=header)


def write_text(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a single string column as text lines into a new folder."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_pairs_as_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` text lines, one file per partition."""
    write_text(df.select(F.format_string("(%s,%s)", F.col(key), F.col(value)).alias("value")), path)


def compact_text_files(spark: SparkSession, source_dir: str, target_dir: str, n_files: int) -> DataFrame:
    """Merge the lines of every text file under ``source_dir`` into ``n_files`` files.

    Every line is kept (order is not); a round-robin shuffle spreads them
    evenly, so output files have equal sizes. Returns the compacted lines.
    """
    lines = scan_text(spark, source_dir).select("value")
    write_text(lines.repartition(n_files), target_dir)
    return spark.read.text(target_dir).select(F.col("value").alias("line"))
