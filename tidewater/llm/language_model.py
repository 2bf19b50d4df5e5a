"""Score texts with a hashed maximum-entropy language model.

A word's probability is that of its class, given the words before it, times its
share of the class. Classes are the commonest words, one each, and the
commonest endings, which tell language and part of speech. Class probabilities
are a softmax over hashed features: the last class, the last two as a pair, the
second and third last alone (skips), and the last word. Tasks run gradient steps over all their
training texts, and the mean of their weights is the model.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.worker import portions

# Words whose counts every worker holds; the counts of others are joined.
FREQUENT_WORDS = 1 << 18
WORD_CLASSES, ENDING_CLASSES = 32, 31
CLASSES = WORD_CLASSES + ENDING_CLASSES + 1
FEATURES = 1 << 14
BATCH = 4096
RATE = 0.5
_FLUSH = 1 << 20
# The token after the last word. No word is empty.
END = b""


class Model(NamedTuple):
    """``words`` maps frequent words to places in ``counts`` and ``classes``; ``endings``
    gives the class of other words; ``log_sizes`` has each class's log10 of occurrences."""

    words: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    endings: dict[bytes, int]
    log_sizes: np.ndarray
    prior: np.ndarray
    weights: np.ndarray | None


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end token; null has the end alone."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over the tokens of all rows; tasks add up their own words first."""
    def count(batches):
        seen: Counter = Counter()

        def report():
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()),
                                               pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in portions(batches):
            for body in batch.column(0).to_pylist():
                seen.update(tokens(body))
            if len(seen) > _FLUSH:
                yield report()
                seen.clear()
        yield report()

    return (docs.select(text).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows of the greatest ``n``, at most ``most`` of them: those above a level that is
    found from the number of rows at each eighth of a power of two."""
    level = F.floor(F.log2(F.col("n").cast("double")) * 8)
    total, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        total += row["count"]
        if total > most:
            break
        least = row.level
    return counts.where(F.lit(False) if least is None else level >= least)


def _vocabulary(counts: DataFrame, frequent_words: int) -> Model:
    frequent = most_frequent(counts, frequent_words).toArrow()
    order = np.lexsort((frequent.column("word").to_numpy(), -frequent.column("n").to_numpy()))
    words = [frequent.column("word")[k].as_py() for k in order.tolist()]
    own = [END, *[word for word in words if word != END]][:WORD_CLASSES]
    ending = F.expr("substring(word, greatest(length(word) - 1, 1), 2)")
    rest = counts.where(~F.col("word").isin(*[F.lit(w) for w in own])).groupBy(ending.alias("ending")).agg(
        F.sum(F.col("n") + 1).alias("size"))
    common = most_frequent(rest.select(F.col("ending").alias("word"), F.col("size").alias("n")), 1 << 12).collect()
    common = sorted(common, key=lambda row: (-row.n, row.word))[:ENDING_CLASSES]
    endings = {bytes(row.word): WORD_CLASSES + k for k, row in enumerate(common)}
    sums = counts.agg(F.sum(F.col("n") + 1)).first()[0] or 0
    known = dict(zip(words, np.arange(len(words)).tolist()))
    n = frequent.column("n").to_numpy()[order].astype(np.float64)
    # One more for each class: the words never seen in training that would belong to it.
    sizes = np.ones(CLASSES)
    sizes[:len(own)] += [n[known[word]] + 1 if word in known else 0 for word in own]
    sizes[WORD_CLASSES:WORD_CLASSES + len(common)] += [row.n for row in common]
    sizes[-1] = max(1.0, 1 + sums - (sizes[:-1] - 1).sum())
    classes = np.array([endings.get(word[-2:], CLASSES - 1) for word in words], np.int64)
    for k, word in enumerate(own):
        if word in known:
            classes[known[word]] = k
    return Model(known, n, classes, endings, np.log10(sizes), np.log(sizes / sizes.sum()).astype(np.float32), None)


def _coded(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
    """Text number, word number (-1 if not frequent) and class of every token, and each text's other words."""
    lines = [tokens(text) for text in texts]
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    flat = [word for line in lines for word in line]
    numbers = np.array([model.words.get(word, -1) for word in flat], np.int64)
    classes = model.classes[numbers] if len(model.classes) else np.full(len(flat), CLASSES - 1)
    text = np.repeat(np.arange(len(lines)), lengths)
    others: list[list[bytes]] = [[] for _ in lines]
    for at in np.flatnonzero(numbers < 0).tolist():
        word = flat[at]
        classes[at] = model.endings.get(word[-2:], CLASSES - 1) if word else 0
        others[text[at]].append(word)
    return text, numbers, classes, others


def _features(text: np.ndarray, numbers: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Five feature numbers for each token, from tokens before it in its text."""
    def back(values: np.ndarray, by: int) -> np.ndarray:
        moved = np.full(len(values), CLASSES, np.int64)
        moved[by:] = np.where(text[by:] == text[:-by], values[:-by], CLASSES) if len(values) > by else moved[by:]
        return moved

    one, two, three = (back(classes, by) for by in (1, 2, 3))
    word = back(np.where(numbers < 0, classes, numbers + CLASSES + 1), 1)
    # The last class alone lets pairs and words that are rare learn from common ones.
    keys = np.stack([one, two, three, one * (CLASSES + 1) + two, word], 1) * 5 + np.arange(5)
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64)


def _class_scores(weights: np.ndarray, prior: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Score of every class for each row of ``features``, less the row's greatest; the
    classes' probabilities are in proportion to its exponential."""
    scores = weights.take(features[:, 0], axis=0)
    scores += prior
    for k in range(1, features.shape[1]):
        scores += weights.take(features[:, k], axis=0)
    scores -= scores.max(1, keepdims=True)
    return scores


def _chosen_logs(model: Model, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log probability of each token's class."""
    scores = _class_scores(model.weights, model.prior, features)
    chosen = scores[np.arange(len(classes)), classes]
    return chosen - np.log(np.exp(scores, out=scores).sum(1))


def _train(docs: DataFrame, text: str, model: Model) -> np.ndarray:
    """Weights after gradient steps over all texts, averaged by how often tasks saw each feature."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def descend(batches):
        known = Model(*shared.value)
        weights = np.zeros((FEATURES, CLASSES), np.float32)
        squares, seen = np.full(FEATURES, 1e-6, np.float32), np.zeros(FEATURES, np.float32)
        for batch in portions(batches):
            line, numbers, classes, _ = _coded(known, batch.column(0).to_pylist())
            features = _features(line, numbers, classes)
            for at in range(0, len(classes), BATCH):
                part, truth = features[at:at + BATCH], classes[at:at + BATCH]
                slope = _class_scores(weights, known.prior, part)
                np.exp(slope, out=slope)
                slope /= slope.sum(1, keepdims=True)
                slope[np.arange(len(truth)), truth] -= 1
                for k in range(part.shape[1]):
                    order = np.argsort(part[:, k])
                    met = part[order, k]
                    first = np.flatnonzero(np.append(True, met[1:] != met[:-1]))
                    rows, times = met[first], np.diff(np.append(first, len(met)))
                    step = np.add.reduceat(slope.take(order, axis=0), first, axis=0)
                    squares[rows] += (step * step).sum(1)
                    seen[rows] += times
                    weights[rows] -= RATE * step / np.sqrt(squares[rows])[:, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.column_stack([weights * seen[:, None], seen]).tobytes()], pa.binary())], ["sums"])

    sums = (docs.select(text).mapInArrow(descend, "sums binary").rdd
            .map(lambda row: np.frombuffer(row.sums, np.float32).astype(np.float64))
            .treeReduce(lambda a, b: a + b, depth=4)).reshape(FEATURES, CLASSES + 1)
    return (sums[:, :-1] / np.maximum(sums[:, -1:], 1)).astype(np.float32)


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``key, in_training, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    The model learns from the rows where ``training`` holds. ``base_score`` is
    the log10 probability of the text under add-one word frequencies, ``score``
    under the model. Words never seen in training count as one more word.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("in_training"))
    learned = rows.where("in_training")
    counts = stored(count_words(learned))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = _vocabulary(counts, frequent_words)
    weights = _train(learned, "text", vocabulary) if total else np.zeros((FEATURES, CLASSES), np.float32)
    shared = spark.sparkContext.broadcast(tuple(vocabulary._replace(weights=weights)))

    def score(batches):
        model = Model(*shared.value)
        logs = np.log10(model.counts + 1)
        for batch in portions(batches):
            line, numbers, classes, others = _coded(model, batch.column(1).to_pylist())
            features, rows = _features(line, numbers, classes), batch.num_rows
            chosen = np.concatenate([
                _chosen_logs(model, features[at:at + BATCH], classes[at:at + BATCH])
                for at in range(0, len(classes), BATCH)])
            frequent = numbers >= 0
            words = np.where(frequent, logs[numbers] if len(logs) else 0.0, 0.0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(np.bincount(line, minlength=rows)),
                pa.array(np.bincount(line, frequent, rows).astype(np.int64)),
                pa.array(np.bincount(line, words, rows)),
                pa.array(np.bincount(line, chosen / np.log(10) - model.log_sizes[classes], rows)),
                pa.array(others, pa.list_(pa.binary()))], names)

    names = ["key", "in_training", "n_tokens", "frequent", "word_logs", "class_logs", "others"]
    kind = docs.schema[key].dataType.simpleString()
    scored = stored(rows.select("key", "text", "in_training").mapInArrow(
        score, f"key {kind}, in_training boolean, n_tokens long, frequent long, word_logs double, "
               "class_logs double, others array<binary>").withColumn("row", F.monotonically_increasing_id()))
    others = (scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").count()
              .join(counts, "word").groupBy("row")
              .agg(F.sum("count").alias("found"), F.sum(F.col("count") * F.log10(F.col("n") + 1.0)).alias("logs")))
    logs = F.col("word_logs") + F.coalesce("logs", F.lit(0.0))
    return (scored.join(others, "row", "left")
            .select(F.col("key").alias(key), "in_training", "n_tokens",
                    (F.col("frequent") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
                    (logs + F.col("class_logs")).alias("score")))
