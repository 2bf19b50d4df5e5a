"""Run a function on every row and the row after it, in key order, in parallel."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.worker import portions

SPANS_PER_PARTITION = 4


def map_with_next(docs: DataFrame, key: str, text: str, function: Callable[[str, str], tuple],
                  schema: str) -> DataFrame:
    """``key`` and the columns that ``function(text, next text)`` returns for each row.

    Rows are in ascending order of the integer ``key`` (null first, equal keys
    by text); the last row is followed by the first. The key range is cut into
    spans at quantiles. The first row of a span also goes to the span before,
    as the successor of that one's last row, so spans need no other contact.
    Null texts count as empty.
    """
    spark = docs.sparkSession
    lowest = np.iinfo(np.int64).min
    keyed = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    spans = SPANS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("key"))
    edges = keys.approxQuantile("key", [k / spans for k in range(1, spans)], 0.25 / spans)
    edges = spark.sparkContext.broadcast(np.unique(np.array(edges, np.float64)))

    def between_edges(batches):
        for batch in batches:
            at = np.searchsorted(edges.value, batch.column(0).to_numpy().astype(np.float64), "right")
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), batch.column(0)], ["span", "key"])

    # Quantiles are rounded; spans start at the least key that exists between two of them.
    firsts = keys.mapInArrow(between_edges, "span long, key long").groupBy("span").agg(F.min("key").alias("key"))
    cuts = [row.key for row in firsts.collect()]
    starts = spark.sparkContext.broadcast(np.array(sorted(cuts), np.int64))

    def place(batches):
        for batch in batches:
            keys_here = batch.column(0).fill_null(lowest).to_numpy()
            span = np.searchsorted(starts.value, keys_here, "right") - 1
            leads = np.flatnonzero(starts.value[span] == keys_here) if len(span) else np.zeros(0, np.int64)
            rows = pa.array(np.concatenate([np.arange(len(span)), leads]))
            spans_out = np.concatenate([span, (span[leads] - 1) % max(1, len(starts.value))])
            guest = np.concatenate([np.zeros(len(span), bool), np.ones(len(leads), bool)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(spans_out, pa.int64()), pa.array(guest), batch.column(0).take(rows),
                 batch.column(1).take(rows)], ["span", "guest", "key", "text"])

    def pairs(batches):
        held = None
        for batch in portions(batches):
            keys_out, made = [], []
            for span, guest, at, body in zip(*(column.to_pylist() for column in batch.columns)):
                if held and held[0] == span:
                    keys_out.append(held[1])
                    made.append(function(held[2], body))
                held = None if guest else (span, at, body)
            columns = list(zip(*made)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys_out, pa.int64()), *[pa.array(c) if c else pa.nulls(0) for c in columns]],
                ["key", *names]).cast(target)

    names = [part.split()[0] for part in schema.split(",")]
    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    target = pa.schema([("key", pa.int64()), *[(n, kinds[part.split()[1]])
                                               for n, part in zip(names, schema.split(","))]])
    return (keyed.mapInArrow(place, "span long, guest boolean, key long, text string")
            .repartition("span").sortWithinPartitions("span", "guest", "key", "text")
            .mapInArrow(pairs, f"key long, {schema}").withColumnRenamed("key", key))
