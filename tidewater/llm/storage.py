"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_dir

# Folders to remove at the end of each open ``scratch`` block, the innermost last.
_open_blocks: list[list[str]] = []


def stored(table: DataFrame, lasting: bool = False) -> DataFrame:
    """``table`` written once under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs no more than its running tasks. Inside a ``scratch`` block the
    files go when the block ends, unless they are ``lasting``.
    """
    folder = new_run_dir(table.sparkSession, "corpus")
    if _open_blocks and not lasting:
        _open_blocks[-1].append(folder)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are stored within the block when it ends, but for lasting ones."""
    _open_blocks.append([])
    try:
        yield
    finally:
        for folder in _open_blocks.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
