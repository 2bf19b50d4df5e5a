"""Align the tokens that two tokenizers give for the same text.

Both tokenizers split ``" " + text`` into tokens of some bytes each. Where a token of
both ends at the same byte, a group ends; groups are the smallest stretches of text
that both cut alike. Every token of the first tokenizer in a group is linked with
every token of the second one there.

How many texts hold a link is counted over all of them. The counts are looked up in two
tiers: those of frequent links go to every task, the rest are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.worker import kept_in_worker, portions

# How the byte-level tokenizer splits a text before it joins bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A link is one number below 2^31: the first tokenizer's id times this, plus the second one's id.
SECOND_IDS = 1 << 15
# A link is frequent when it makes up at least one part in so many of all links, so there are at most so many.
FREQUENT_SHARE = 1 << 20
# Larger groups give one link for each pair of distinct ids at once.
_PLAIN_GROUP = 1024


def tokenizer_files(folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                    pieces: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """Contents of the two tokenizer files; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as one, open(os.path.join(folder, pieces), "rb") as two:
        return one.read(), two.read()


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the groups of two token lists end, as numbers of tokens of each list.

    ``first`` and ``second`` are the tokens' numbers of bytes. A table from end to
    token number stands for each list; ends found in both tables close a group.
    """
    ends = np.cumsum(first)
    number = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
    number[np.cumsum(second)] = np.arange(1, len(second) + 1)
    shared = number[ends]
    return np.flatnonzero(shared) + 1, shared[shared > 0]


def _byte_letters() -> dict[str, int]:
    """Byte-level BPE shows printable Latin-1 bytes as themselves and the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _expanded(ids: tuple[np.ndarray, np.ndarray], stops: tuple[np.ndarray, np.ndarray],
              owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links of each owner (its number in the upper bits) and how often they occur.
    ``owner`` names the text that each group belongs to."""
    sizes = [np.diff(stop, prepend=0) for stop in stops]
    pairs = sizes[0] * sizes[1]
    plain = pairs <= _PLAIN_GROUP
    # Each first token of a plain group comes up once for each second token there.
    times = np.repeat(np.where(plain, sizes[1], 0), sizes[0])
    starts = np.repeat(stops[1] - sizes[1], sizes[0])
    place = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    links = np.repeat(ids[0], times) * SECOND_IDS + ids[1][np.repeat(starts, times) + place]
    links += np.repeat(np.repeat(owner, sizes[0]), times) << 32
    found, counts = np.unique(links, return_counts=True)
    if plain.all():
        return found, counts
    rest = Counter(dict(zip(found.tolist(), counts.tolist())))
    for group in np.flatnonzero(~plain).tolist():
        one, two = (Counter(i[stop[group] - size[group]:stop[group]].tolist()) for i, stop, size in zip(ids, stops, sizes))
        for i, n in one.items():
            for j, m in two.items():
                rest[(int(owner[group]) << 32) + i * SECOND_IDS + j] += n * m
    found = np.array(sorted(rest), np.int64)
    return found, np.array([rest[link] for link in found.tolist()], np.int64)


class Aligner:
    """Both tokenizers, ready to align many texts at once."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        letters, content = _byte_letters(), json.loads(byte_level)
        special = {token["content"] for token in content["added_tokens"]}
        # Strings of special tokens are plain text here, so the encoding knows none.
        ranks = {bytes(map(letters.__getitem__, token)): i
                 for token, i in content["model"]["vocab"].items() if token not in special}
        self._first = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        first = np.zeros(max(ranks.values()) + 1, np.int64)
        first[list(ranks.values())] = list(map(len, ranks))
        self._piece_bytes = second = [bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()
                  for i, piece in enumerate(map(self._second.id_to_piece, range(self._second.vocab_size())))]
        if len(second) > SECOND_IDS or len(first) * SECOND_IDS > 1 << 31:
            raise ValueError("the vocabularies are too large to number their links")
        self._sizes = first, np.array(list(map(len, second)))
        numbers = range(max(len(first), len(second)))
        self._written = [f"{i}{mark}" for mark in ",|;" for i in numbers]

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, unless the second one doesn't keep the text's bytes; the first always does."""
        pieces = self._second.encode(text)
        if b"".join(map(self._piece_bytes.__getitem__, pieces)) != (" " + text).encode():
            return None
        return self._first.encode_to_numpy(" " + text).astype(np.int64), np.array(pieces, np.int64)

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text: tokens of both kinds, groups, links, hash of the written groups,
        distinct links, and how often each of those occurs."""
        found = [self._ids(text) if text else None for text in texts]
        kept = [k for k, ids in enumerate(found) if ids is not None]
        rows = [(0, 0, 0, 0, "", [], [])] * len(texts)
        if not kept:
            return rows
        ids = tuple(np.concatenate([found[k][side] for k in kept]) for side in (0, 1))
        stops = common_ends(*(size[i] for size, i in zip(self._sizes, ids)))
        # Texts follow one another; the end of each is a common end.
        ends = tuple(np.cumsum([len(found[k][side]) for k in kept]) for side in (0, 1))
        groups = np.searchsorted(stops[0], ends[0]) + 1
        owner = np.repeat(np.arange(len(kept)), np.diff(groups, prepend=0))
        links, times = _expanded(ids, stops, owner)
        edges = np.searchsorted(links, np.arange(len(kept) + 1) << 32)
        links &= (1 << 32) - 1
        # Tokens in the order in which they are written, each with the mark that follows it.
        marks = len(self._written) // 3
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        sizes = [np.diff(stop, prepend=0) for stop in stops]
        for side, before in ((0, stops[1] - sizes[1]), (1, stops[0])):
            token = ids[side].copy()
            token[stops[side] - 1] += marks * (side + 1)
            order[np.arange(len(token)) + np.repeat(before, sizes[side])] = token
        written, at, last = order.tolist(), 0, (0, 0, 0)
        for n, k in enumerate(kept):
            end = (int(ends[0][n]), int(ends[1][n]), int(groups[n]))
            text = "".join(map(self._written.__getitem__, written[at:end[0] + end[1]]))[:-1]
            at, own = end[0] + end[1], slice(edges[n], edges[n + 1])
            rows[k] = (*(b - a for a, b in zip(last, end)), int(times[own].sum()),
                       hashlib.sha256(text.encode()).hexdigest(), links[own], times[own])
            last = end
        return rows


def align_tokens(docs: DataFrame, files: tuple[str, bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_a, n_b, n_groups, n_links, groups_sha256, links, times`` for each row.

    ``files`` are the contents of both tokenizer files. ``links`` holds the distinct
    links and ``times`` how often each occurs in the text. The hash is that of the groups
    as text: ids of a group joined by commas, both kinds by ``|``, groups by ``;``.
    Null and empty texts, and those whose bytes a tokenizer changes, have no tokens.
    Repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches):
        aligner = kept_in_worker(f"aligner {hash(shared.value)}", lambda: Aligner(*shared.value))
        for batch in portions(batches, 64):
            columns = list(zip(*aligner.align(batch.column(1).to_pylist())))
            lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, column)]).astype(np.int32),
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *column]).astype(kind)))
                     for column, kind in zip(columns[5:], (np.int32, np.int64))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(column, pa.int64()) for column in columns[:4]],
                 pa.array(columns[4], pa.string()), *lists],
                ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "links array<int>, times array<long>").withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: the number of texts that hold a link, and whether none of the
    first tokenizer's id is in more."""
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n")))
    first = F.shiftright("link", SECOND_IDS.bit_length() - 1)
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return (counts.withColumn("first", first).join(highest, "first")
            .select("link", "n", (F.col("n") == F.col("most")).alias("best")))


def score_links(docs: DataFrame, files: tuple[str, bytes], key: str = "doc_id", text: str = "text",
                share: int = FREQUENT_SHARE) -> DataFrame:
    """``align_tokens`` plus ``n_best``, the links that are the commonest of their first id in
    all texts, and ``count_sum``, the sum over links of the number of texts that hold each."""
    aligned = stored(align_tokens(docs, files, key, text).withColumn("_row", F.monotonically_increasing_id()))
    counts = stored(link_counts(aligned))
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = counts.where(F.col("n") * share >= total).orderBy("link").toArrow()
    table = docs.sparkSession.sparkContext.broadcast(tuple(column.to_numpy() for column in often.columns))

    def look_up(batches):
        links, counts, best = table.value
        for batch in portions(batches, 4096):
            lists = [batch.column(name) for name in ("links", "times")]
            edges = lists[0].offsets.to_numpy() - lists[0].offsets[0].as_py()
            held, times = (column.flatten().to_numpy() for column in lists)
            at = np.minimum(np.searchsorted(links, held), max(len(links) - 1, 0))
            known = links[at] == held if len(links) else np.zeros(len(held), bool)
            n, top = (np.where(known, column[at], 0) if len(links) else np.zeros(len(held)) for column in (counts, best))
            sums = [np.diff(np.concatenate([[0], np.cumsum(times * each)])[edges]).astype(np.int64) for each in (top, n)]
            missed = np.concatenate([[0], np.cumsum(~known)])[edges].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), *map(pa.array, sums),
                 *[pa.ListArray.from_arrays(missed, pa.array(column[~known])) for column in (held, times)]],
                ["_row", "n_best", "count_sum", "links", "times"])

    sums = stored(aligned.select("_row", "links", "times").mapInArrow(
        look_up, "_row long, n_best long, count_sum long, links array<int>, times array<long>"))
    rare = (sums.select("_row", F.explode(F.arrays_zip("links", "times")).alias("held"))
            .select("_row", F.col("held.links").alias("link"), F.col("held.times").alias("times")).join(counts, "link")
            .select("_row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    whole = (sums.select("_row", "n_best", "count_sum").unionByName(rare).groupBy("_row")
             .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(whole, "_row").drop("_row")
