"""Phrases whose words occur together more often than apart.

Phrases of up to five words are counted in two passes. The first sends every phrase, as a
hash, to the partition that its hash names, where a Misra-Gries summary keeps the
possibly frequent ones: its capacity exceeds the partition's phrases divided by the
wanted count, so none that occurs often enough is lost. The second pass counts
exactly those that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.worker import portions
from tidewater.operators.ranking import group_top_n

LONGEST = 5
# Counters that one summary holds.
SUMMARY_SIZE = 1 << 18
# The second pass skips phrases that this many bits rule out; phrases that pass by chance cost time only.
FILTER_BITS = 1 << 27

_ENDS_PIECE = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; a full stop stands between pieces."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_ENDS_PIECE).replace(b".", b" . ").split()


def phrase_hashes(words: list[bytes], seeds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where phrases of so many words start and their hashes.
    ``seeds`` tells words of different languages apart; no phrase crosses a full stop."""
    stops = np.fromiter((word == b"." for word in words), bool, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    # Words up to the next full stop, the word itself included.
    places = np.append(np.flatnonzero(stops), len(words))
    left = places[np.searchsorted(places, np.arange(len(words)))] - np.arange(len(words))
    runs = seeds.copy()
    for length in range(1, LONGEST + 1):
        starts = np.flatnonzero(left >= length)
        runs[starts] = (runs[starts] ^ hashes[starts + length - 1]) * _ODD
        runs[starts] ^= runs[starts] >> np.uint64(29)
        yield length, starts, runs[starts] * _MIX


def _in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes], np.ndarray, np.ndarray]]:
    """Languages, words of many texts in turn, the number of each word's language, and its seed."""
    for batch in portions(batches):
        languages = batch.column(0).to_pylist()
        names = sorted(set(languages))
        numbers = {name: k for k, name in enumerate(names)}
        words, owners, lengths = [], [], []
        for language, text in zip(languages, batch.column(1).to_pylist()):
            found = words_of(text)
            found.append(b".")
            words += found
            owners.append(numbers[language])
            lengths.append(len(found))
        seeds = np.array([xxhash.xxh3_64_intdigest(name.encode()) for name in names], np.uint64)
        owner = np.repeat(np.array(owners, np.int64), lengths)
        yield names, words, owner, seeds[owner]


class Summary:
    """Misra-Gries counters for 32-bit keys, many added at a time.

    When more than ``capacity`` keys are held, the count of the first one beyond it is taken off
    every key. ``lost`` adds up what was taken off, so a key's true count is at most
    its counter plus ``lost``, and ``lost`` never exceeds all counts divided by ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add ``counts`` of ``keys``, which may repeat."""
        self._waiting.append((keys, counts))
        if sum(len(keys) for keys, _ in self._waiting) > 8 * self.capacity:
            self._merge()

    def _merge(self) -> None:
        keys, counts = (np.concatenate(columns) for columns in zip((self.keys, self.counts), *self._waiting))
        self._waiting.clear()
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[:len(keys)]
        self.keys = keys[starts]
        self.counts = np.add.reduceat(counts[order], starts) if len(keys) else counts
        extra = len(self.keys) - self.capacity
        if extra > 0:
            cut = np.partition(self.counts, extra - 1)[extra - 1]
            self.lost += int(cut)
            self.keys, self.counts = self.keys[self.counts > cut], self.counts[self.counts > cut] - cut

    def frequent(self, least: int) -> np.ndarray:
        """Keys that may occur ``least`` times or more."""
        self._merge()
        return self.keys[self.counts + self.lost >= least]


def _packed(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Keys as steps from one to the next, with bytes of one rank together, which compresses well."""
    order = np.argsort(keys)
    steps = np.diff(keys[order], prepend=np.uint32(0)).astype(np.uint32)
    return tuple(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T).tobytes()
                 for values in (steps, np.minimum(counts[order], (1 << 32) - 1).astype(np.uint32)))


def _unpacked(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = (np.ascontiguousarray(np.frombuffer(values, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
                     for values in (keys, counts))
    return np.cumsum(steps, dtype=np.uint32), counts.astype(np.int64)


def possibly_frequent(docs: DataFrame, least: int, size: int = SUMMARY_SIZE) -> DataFrame:
    """``bit``: filter places of every phrase that may occur ``least`` times or more.
    ``docs`` has the columns ``lang`` and ``text``."""
    # Two bytes make at least one word or the end of a piece, and each word starts up to five phrases.
    bytes_in_all = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    most = LONGEST * (bytes_in_all // 2 + 1)
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(width, -(-most // (least * size // 2)))
    # Parts differ a little in size.
    capacity = max(1024, 2 * (most // (least * parts) + 1))

    def send(batches):
        held: list[np.ndarray] = []

        def rows():
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            # The upper half of a hash names the part, the lower half the phrase in it.
            part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            filled = np.flatnonzero(np.diff(edges))
            packed = [_packed(keys[edges[p]:edges[p + 1]].astype(np.uint32), counts[edges[p]:edges[p + 1]]) for p in filled]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int64()), *[pa.array(column, pa.binary()) for column in zip(*packed)]],
                ["part", "keys", "counts"])

        for _, words, _, seeds in _in_batches(batches):
            held.extend(hashes for _, _, hashes in phrase_hashes(words, seeds))
            if sum(map(len, held)) > 3_000_000:
                yield from rows()
        if held:
            yield from rows()

    def summarise(batches):
        part, summary = None, None
        for batch in portions(batches, 16):
            for at, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if at != part:
                    yield from report(part, summary)
                    part, summary = at, Summary(capacity)
                summary.add(*_unpacked(keys, counts))
        yield from report(part, summary)

    def report(part, summary):
        if summary is not None:
            bits = np.unique(filter_bits(summary.frequent(least)))
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.int64())], ["bit"])

    return (docs.select("lang", "text").mapInArrow(send, "part long, keys binary, counts binary")
            .repartition(parts, "part").sortWithinPartitions("part").mapInArrow(summarise, "bit long"))


def filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Filter place of each phrase, from the lower half of its hash."""
    return (hashes.astype(np.uint64) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def frequent_phrases(docs: DataFrame, least: int, size: int = SUMMARY_SIZE) -> DataFrame:
    """``lang, phrase, words, n`` for every phrase of up to five words that occurs at least ``least``
    times in its language, and for each language a row without phrase that counts its words."""
    spark = docs.sparkSession
    marked = np.zeros(FILTER_BITS // 8, np.uint8)
    # One row for 64 places: a bounded number, however large the corpus is.
    blocks = (possibly_frequent(docs, least, size).groupBy(F.shiftright("bit", 6).alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("marks")).toArrow())
    marked.view(np.int64)[blocks.column("block").to_numpy()] = blocks.column("marks").to_numpy()
    wanted = spark.sparkContext.broadcast(marked)

    def count(batches):
        marks = wanted.value
        phrases: dict[int, tuple] = {}
        counts: dict[int, int] = {}
        totals: dict[str, int] = {}

        def rows():
            names, written, sizes = zip(*phrases.values()) if phrases else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([*names, *totals], pa.string()), pa.array([*written, *[None] * len(totals)], pa.string()),
                 pa.array([*sizes, *[0] * len(totals)], pa.int32()),
                 pa.array([*map(counts.__getitem__, phrases), *totals.values()], pa.int64())],
                ["lang", "phrase", "words", "n"])
            for held in (phrases, counts, totals):
                held.clear()

        for names, words, owner, seeds in _in_batches(batches):
            for length, starts, hashes in phrase_hashes(words, seeds):
                if length == 1:
                    for k, n in enumerate(np.bincount(owner[starts], minlength=len(names)).tolist()):
                        totals[names[k]] = totals.get(names[k], 0) + n
                places = filter_bits(hashes)
                maybe = marks[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1
                found, first, times = np.unique(hashes[maybe], return_index=True, return_counts=True)
                first = starts[maybe][first]
                for key, at, n in zip(found.tolist(), first.tolist(), times.tolist()):
                    if key in counts:
                        counts[key] += n
                    else:
                        counts[key] = n
                        phrases[key] = names[owner[at]], b" ".join(words[at:at + length]).decode("utf-8", "surrogatepass"), length
            if len(counts) > 500_000:
                yield from rows()
        yield from rows()

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, words int, n long")
    return (counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | F.col("phrase").isNull()))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000,
                 size: int = SUMMARY_SIZE) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by how much
    more often their words occur together than apart.

    A phrase has two to five words and occurs ``a >= least`` times. Cut after its first
    words, it scores ``1000 * a * n / (l * r)``, rounded down, for parts that occur ``l`` and
    ``r`` times among ``n`` words; its lowest-scoring cut counts. Phrases found only inside one
    longer phrase are left out. Null texts are empty, a null language is ``und``, and
    repeated rows each count.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = stored(frequent_phrases(docs, least, size))
    known = counted.where("phrase IS NOT NULL")
    totals = stored(counted.where("phrase IS NULL").select("lang", F.col("n").alias("total")))
    words = F.split("phrase", " ")
    parts = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    # A phrase that lies in a longer one as often as it occurs does so in one that is a single word longer.
    shorter = F.array(F.array_join(F.slice(words, F.lit(1), F.col("words") - 1), " "),
                      F.array_join(F.slice(words, F.lit(2), F.col("words") - 1), " "))
    covers = (known.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    free = (known.where("words > 1").join(covers, ["lang", "phrase"], "left")
            .where(F.col("inside").isNull() | (F.col("inside") < F.col("n"))))
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), words.alias("w"),
                       F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.size("w") - F.col("k")), " ").alias("right"))
    scored = (cuts.join(parts.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"])
              .join(parts.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"])
              .join(totals, "lang"))
    together = (F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)")) * F.col("total").cast("decimal(15,0)")
    apart = F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(18,0)")
    scored = scored.withColumn("together", together).withColumn("apart", apart).withColumn("score", F.expr("together div apart"))
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = group_top_n(best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), ["lang"],
                         [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
