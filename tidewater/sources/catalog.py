"""Catalog (metastore) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_as_table(df: DataFrame, database: str, table: str, location: str | None = None) -> str:
    """Save ``df`` as a catalog table, replacing any table of that name.

    With ``location`` the data goes to that (new) folder and the catalog
    entry points at it; otherwise it is a managed table in the warehouse.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return name


def register_parquet_table(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Register existing Parquet data as an external catalog table (no copy)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return name


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table by database and table name."""
    return spark.table(f"`{database}`.`{table}`")
