"""User functions: vectorised column functions, SQL functions and
per-partition row functions. Built-in expressions stay preferable; these are
for logic that has no native form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def register_vectorised(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                        return_type: DataType | str) -> Callable:
    """Register ``fn`` (Series in, Series out, Arrow batches) for SQL under ``name``."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def register_sql_function(spark: SparkSession, name: str, params: str, return_type: str, body: str) -> None:
    """Register a SQL-bodied function, inlined into generated code when called.

    Example: ``register_sql_function(spark, "times_ten", "p INT", "INT", "p * 10")``.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {return_type} RETURN {body}")


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Run a user function over each partition's row batches; it may drop,
    add or reshape rows. Rows travel as Arrow batches, never one at a time."""
    return df.mapInPandas(fn, schema)
