"""Stream sources: a message log (Kafka), a replay of envelope files, text
lines and a user-written Python source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])


def batch_record_cap(records_per_second_per_partition: int, partitions: int, batch_seconds: float) -> int:
    """Most records one micro-batch may read: rate × partitions × batch length."""
    return int(records_per_second_per_partition * partitions * batch_seconds)


def files_per_trigger(batch_cap: int, records_per_file: int) -> int:
    """Files one micro-batch may take so that it reads at most ``batch_cap``
    records, when every file holds at most ``records_per_file`` records."""
    if records_per_file > batch_cap:
        raise ValueError("files hold more records than one batch may read")
    return batch_cap // records_per_file


def tasks_for(batch_cap: int, records_per_task: int = 20_000) -> int:
    """Tasks that share the keyed state of a stream whose batches hold at most ``batch_cap`` records."""
    return max(1, -(-batch_cap // records_per_task))


def read_topic(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to message-log topics (needs the Kafka connector on the classpath).

    The result has the envelope columns; ``max_offsets_per_trigger`` caps the
    records of one micro-batch across all partitions.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*ENVELOPE_SCHEMA.fieldNames())


def read_envelope_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay envelope records landed as Parquet files, oldest file first.

    Files are taken in modification-time order; ``max_files_per_trigger``
    bounds each micro-batch (with files of at most N records, a batch reads
    at most ``max_files_per_trigger × N`` records).
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded text lines from a TCP socket (column ``value``)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def read_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of files arriving in a folder (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def read_line_files(spark: SparkSession, folder: str, column: str = "line",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines landed as Parquet files with one string column, as a stream."""
    reader = spark.readStream.schema(StructType([StructField(column, StringType(), True)]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
