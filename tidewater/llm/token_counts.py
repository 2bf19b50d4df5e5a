"""Token counts by a two-tier lookup, without shuffling words.

The lengths of frequent words come from a broadcast table; the rest are
encoded once in each worker and cached there.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokens import _NOT_WHITE_SPACE, WordIds, shared_vocabulary
from tidewater.llm.worker import kept_in_worker, portions

# A word is frequent when it makes up at least one part in so many of all words,
# so that no corpus has more frequent words than this.
FREQUENT_WORDS = 1 << 17


def frequent_words(docs: DataFrame, text: str = "text", share: int = FREQUENT_WORDS) -> list[str]:
    """Words that make up at least ``1 / share`` of all words: at most ``share`` of them.

    Every task counts the words of its whole texts and reports those frequent
    in its own part, so a report is bounded too. Only reports are summed. A
    word near the limit may be missed where it is rare in some tasks; callers
    use the list for speed, not for results.
    """
    def count(batches):
        seen, total = Counter(), 0
        for batch in portions(batches):
            for body in batch.column(0).to_pylist():
                words = (body or "").split()
                total += len(words)
                seen.update(words)
            if len(seen) > 8 * share:
                seen = Counter({w: n for w, n in seen.items() if n * share >= total})
        often = [(w, n) for w, n in seen.items() if n * share >= total]
        yield pa.RecordBatch.from_arrays([pa.array([None, *[w for w, _ in often]], pa.string()),
                                          pa.array([total, *[n for _, n in often]], pa.int64())], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts.persist()
    total = counts.where("word IS NULL").first()
    often = counts.where(F.col("word").isNotNull() & (F.col("n") * share >= (total.n if total else 0)))
    words = [row.word for row in often.select("word").toLocalIterator()]
    counts.unpersist()
    return words


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` for each row: UTF-8 bytes and tokens of the whole text.

    ``vocabulary`` is the content of a tokenizer file. Null and empty texts have
    no bytes and no tokens; special-token strings inside a text count as the
    library counts them.
    """
    spark = docs.sparkSession
    content = shared_vocabulary(spark, vocabulary)
    ids = WordIds(vocabulary)
    table = spark.sparkContext.broadcast({word: len(ids[word]) // 4 for word in frequent_words(docs, text)})

    def count(batches):
        often = table.value
        rare = kept_in_worker(f"word ids {hash(content.value)}", lambda: WordIds(content.value))
        for batch in portions(batches):
            tokens, sizes = [], []
            for body in batch.column(1).to_pylist():
                body = body or ""
                sizes.append(len(body.encode()))
                if _NOT_WHITE_SPACE.search(body):
                    tokens.append(len(rare.encode(body)) // 4)
                    continue
                words = body.split()
                lengths = list(map(often.get, words))
                misses = [word for word, length in zip(words, lengths) if length is None]
                tokens.append(sum(filter(None, lengths)) + rare.lengths(misses))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("key", key))
