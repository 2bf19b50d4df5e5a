"""Pack token sequences of bounded length as full as possible.

Texts become token ids and an end id; only texts longer than a sequence are
cut. A configuration program over the histogram of piece lengths (at most one
count for each length) says which lengths go together; every piece then finds
its sequence from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.configurations import configurations
from tidewater.llm.ranks import ranked
from tidewater.llm.storage import stored
from tidewater.llm.tokens import WordIds, shared_vocabulary
from tidewater.llm.worker import kept_in_worker, portions

SEQUENCE_TOKENS = 4096
END_ID = 1


def pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
           capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """``key, piece, start, length, ids_crc32`` for each piece of each row, and the
    token ``ids`` when asked for. Null and empty texts hold the end id alone."""
    content = shared_vocabulary(docs.sparkSession, vocabulary)
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        words = kept_in_worker(f"word ids {hash(content.value)}", lambda: WordIds(content.value))
        for batch in portions(batches):
            rows, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, body in enumerate(batch.column(1).to_pylist()):
                data = words.encode(body or "") + end
                for number, start in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[start:start + 4 * capacity]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                       pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            names = ["key", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(key, text).mapInArrow(cut, schema).withColumnRenamed("key", key)


def pack(rows: DataFrame, key: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``rows`` (with ``piece`` and ``length`` up to ``capacity``) plus ``sequence_id`` and ``offset``.

    Sequences are filled without gaps from offset 0. ``rows`` is read three
    times, so pass a stored table. Rows equal in key and piece are interchangeable.
    """
    spark = rows.sparkSession
    histogram = {row.length: row["count"] for row in rows.groupBy("length").count().collect()}
    placed: dict[int, int] = {}
    slots, first = [], 0
    for sequences, held in configurations(histogram, capacity):
        offset = 0
        for length, each in held.items():
            start = placed.get(length, 0)
            placed[length] = start + sequences * each
            slots.append((length, start, placed[length], each, first, offset))
            offset += length * each
        first += sequences
    table = spark.createDataFrame(
        slots, "_length long, _from long, _to long, _each long, _first long, _offset long")
    numbered = ranked(rows, ["length"], [], [key, "piece"], "_rank")
    number = F.col("_rank") - F.col("_from")
    return (numbered.join(F.broadcast(table), (F.col("length") == F.col("_length"))
                          & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .withColumn("sequence_id", F.col("_first") + F.floor(number / F.col("_each")))
            .withColumn("offset", F.col("_offset") + number % F.col("_each") * F.col("length"))
            .drop("_rank", *table.columns))


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack(stored(pieces(docs, vocabulary, key, text, capacity, with_ids=with_ids)), key, capacity)
