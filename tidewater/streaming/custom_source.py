"""A user-written stream source: an order log kept as Parquet segment files.

Registered under the name ``order_log``. Option: ``path`` (folder of
segment files, a local path or a URI that pyarrow's file systems read, such
as ``s3://`` or ``hdfs://``). The offset is the number of segment files consumed, in
file-name order, so a restart resumes exactly after the last committed
file. Each segment becomes one input partition, decoded in its task with
pyarrow and handed to Spark as Arrow record batches.

The source always reports every available segment as its latest offset:
with an ``availableNow`` trigger Spark asks for the latest offset once and
stops there, so a per-batch cap inside the source would end the run early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tidewater.streaming.paths import filesystem, list_files
from tidewater.streaming.sources import ENVELOPE_SCHEMA


class SegmentPartition(InputPartition):
    """One segment file to read."""

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class OrderLogStreamReader(DataSourceStreamReader):
    """Offsets are ``{"files": n}``: the first n segments in name order."""

    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.folder = options["path"]

    def _segments(self) -> list[str]:
        return [path for _, path in list_files(self.folder, ".parquet")]

    def initialOffset(self) -> dict:
        return {"files": 0}

    def latestOffset(self) -> dict:
        return {"files": len(self._segments())}

    def partitions(self, start: dict, end: dict):
        segments = self._segments()
        return [SegmentPartition(p) for p in segments[start["files"]:end["files"]]]

    def commit(self, end: dict) -> None:
        # Segments are immutable log files; nothing to release.
        return None

    def read(self, partition: SegmentPartition):
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        fs, _ = filesystem(self.folder)
        # Spark writes times that pyarrow would read as nanoseconds.
        table = pq.read_table(partition.path, columns=[f.name for f in ENVELOPE_SCHEMA.fields], filesystem=fs,
                              coerce_int96_timestamp_unit="us")
        yield from table.cast(to_arrow_schema(ENVELOPE_SCHEMA)).to_batches()


class OrderLogSource(DataSource):
    """``spark.readStream.format("order_log").option("path", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "order_log"

    def schema(self) -> StructType:
        return ENVELOPE_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return OrderLogStreamReader(schema, self.options)


def read_order_log(spark: SparkSession, folder: str) -> DataFrame:
    """Register the ``order_log`` source and open it as a stream."""
    spark.dataSource.register(OrderLogSource)
    return spark.readStream.format("order_log").option("path", folder).load()
