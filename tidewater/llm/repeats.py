"""Remove long passages that occur more than once, by prefix-free parsing.

A rolling hash picks trigger strings: of the triggers in every stretch of
``length`` bytes, the least names the stretch. Neighbouring stretches with one
name form a phrase, so texts are parsed into overlapping phrases wherever they
lie, and equal stretches always lie in phrases of one name. Phrases whose name
is unique hold no repeats and are dropped unread, unless the trigger recurs in
them. The rest is the dictionary:
its suffixes are sorted by the hash of their first ``length`` bytes, which puts
equal ones side by side, and the parse carries the repeats back to the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.worker import portions, slices, text_bytes

LENGTH = 200
TRIGGER_BYTES = 32
# Phrases of one name that a single task may sort; a name with more is spread by suffix.
NAME_PHRASES = 1 << 17
_SLICE = 1 << 18
_SORTED_BYTES = 1 << 20
_BYTE = np.random.default_rng(20).integers(1 << 63, size=256, dtype=np.uint64)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _LEFT + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _RIGHT
    return mixed


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    hashes, span = _BYTE[data], 1
    while span < length:
        step = min(span, length - span)
        hashes = _joined(hashes[:len(hashes) - step], hashes[step:])
        span += step
    return hashes


def _least(values: np.ndarray, length: int) -> np.ndarray:
    span = 1
    while span < length:
        step = min(span, length - span)
        values = np.minimum(values[:len(values) - step], values[step:])
        span += step
    return values


def _recurring(hashes: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Names that a single phrase can hold twice, as in periodic text."""
    width = len(hashes) - len(names) + 1
    edge = np.full(width - 1, ~np.uint64(0))
    named = ~_least(np.concatenate([edge, ~names, edge]), width)
    places = np.flatnonzero(hashes == named)
    # Two triggers of one name share a phrase when no stretch between them misses both.
    again = (np.diff(places) <= width) & (hashes[places[1:]] == hashes[places[:-1]])
    return np.unique(hashes[places[1:][again]])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``row, name, first, count, recurs`` of each phrase: stretches start at ``count``
    places from ``first`` on, in bytes from the start of the row, and ``recurs``
    tells whether the phrase may hold its trigger twice."""
    if len(data) < length:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    trigger = min(TRIGGER_BYTES, length)
    hashes = rolling_hashes(data, trigger)
    names = _least(hashes, length - trigger + 1)
    starts, stops = offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])
    edges = np.zeros(len(data) + 1, np.int8)
    long = stops > starts
    np.add.at(edges, starts[long], 1)
    np.add.at(edges, stops[long], -1)
    inside = np.cumsum(edges)[:len(names)].astype(bool)
    begins = inside.copy()
    begins[1:] &= names[1:] != names[:-1]
    begins[starts[long]] = True
    first = np.flatnonzero(begins)
    row = np.searchsorted(offsets, first, "right") - 1
    following = np.append(first[1:], len(data))
    return (row, names[first].view(np.int64), first - offsets[row], np.minimum(following, stops[row]) - first,
            np.isin(names[first], _recurring(hashes, names)))


def repeated_stretches(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray,
                       length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``phrase, from, to``: runs of starts in each phrase whose stretch occurs more than once in ``data``."""
    phrase = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = rolling_hashes(data, length)[offsets[phrase] + place]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    if not len(at):
        return at, at, at
    new = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(phrase[at]) > 0)))
    last = at[np.append(new[1:], len(at)) - 1]
    return phrase[at[new]], place[at[new]], place[last]


def _named(docs: DataFrame, text: str, length: int) -> DataFrame:
    """``name, node, first, count, recurs`` of every phrase; ``node`` is a 64-bit hash of the whole text."""
    def parse(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for low, high in slices(offsets, _SLICE):
                part, edges = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
                row, name, first, count, recurs = phrases(part, edges, length)
                body = memoryview(part)
                nodes = np.array([xxhash.xxh3_64_intdigest(body[a:b]) for a, b in zip(edges[:-1], edges[1:])],
                                 np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name), pa.array(nodes[row]), pa.array(first.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(recurs)],
                    ["name", "node", "first", "count", "recurs"])

    return docs.select(text).mapInArrow(parse, "name long, node long, first int, count int, recurs boolean")


def _packed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, node, packed``: texts compressed for the way to their phrases and repeats."""
    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in portions(batches):
            texts = [(body or "").encode() for body in batch.column(1).to_pylist()]
            nodes = np.array([xxhash.xxh3_64_intdigest(body) for body in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes), pa.array([squeeze.compress(body) for body in texts], pa.binary())],
                ["key", "node", "packed"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(pack, f"key {kind}, node long, packed binary")


def _dictionary(texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """``name, node, first, count, crowded, body`` of the phrases in ``shared``, with their bytes."""
    def cut(batches):
        expand, seen = zstandard.ZstdDecompressor(), {}
        for batch in portions(batches):
            rows = []
            for node, packed, parts in zip(*(batch.column(k).to_pylist() for k in range(3))):
                # Two copies of a text show that all of it repeats; more would only crowd its phrases.
                seen[node] = seen.get(node, 0) + 1
                if seen[node] <= 2:
                    body = expand.decompress(packed)
                    rows.extend((p["name"], node, p["first"], p["count"], p["crowded"],
                                 body[p["first"]:p["first"] + p["count"] + length - 1]) for p in parts)
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["name", "node", "first", "count", "crowded", "body"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
    # A set: copies of a text list the same phrases.
    per_text = shared.groupBy("node").agg(F.collect_set(F.struct("name", "first", "count", "crowded")).alias("parts"))
    return texts.join(per_text, "node").select("node", "packed", "parts").mapInArrow(
        cut, "name long, node long, first int, count int, crowded boolean, body binary")


def _repeats_by_name(dictionary: DataFrame, length: int) -> DataFrame:
    """``node, from, to`` of repeated stretches; all phrases of a name are sorted in one task."""
    def sort(batches):
        def found(table):
            bodies = table.column("body").combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset:bodies.offset + len(bodies) + 1]
            data = np.frombuffer(bodies.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            phrase, low, high = repeated_stretches(data, offsets - offsets[0], table.column("count").to_numpy(), length)
            first = table.column("first").to_numpy()[phrase]
            return pa.RecordBatch.from_arrays(
                [pa.array(table.column("node").to_numpy()[phrase]), pa.array((first + low).astype(np.int64)),
                 pa.array((first + high).astype(np.int64))], ["node", "from", "to"])

        held, size = [], 0
        for batch in portions(batches, 2048):
            held.append(batch)
            size += batch.column("body").nbytes
            if size > _SORTED_BYTES:
                # Phrases of one name stay together: those of the last name wait for the next batch.
                table = pa.Table.from_batches(held).combine_chunks()
                names = table.column("name").to_numpy()
                cut = int(np.searchsorted(names, names[-1]))
                if cut:
                    yield found(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(part.column("body").nbytes for part in held)
        if held:
            yield found(pa.Table.from_batches(held))

    return (dictionary.where("NOT crowded").repartition("name").sortWithinPartitions("name")
            .mapInArrow(sort, "node long, from long, to long"))


def _repeats_by_suffix(dictionary: DataFrame, length: int) -> DataFrame:
    """The same for crowded names: each suffix goes to the task that its hash names."""
    def suffixes(batches):
        for batch in batches:
            for name, node, first, count, _, body in zip(*(column.to_pylist() for column in batch.columns)):
                keys = rolling_hashes(np.frombuffer(body, np.uint8), length)[:count]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(count, name)), pa.array(keys.view(np.int64)), pa.array(np.full(count, node)),
                     pa.array(np.arange(first, first + count))], ["name", "suffix", "node", "from"])

    spread = dictionary.where("crowded").mapInArrow(suffixes, "name long, suffix long, node long, from long")
    twice = spread.groupBy("name", "suffix").count().where("count > 1").select("name", "suffix")
    return spread.join(twice, ["name", "suffix"]).select("node", "from", F.col("from").alias("to"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   name_phrases: int = NAME_PHRASES) -> DataFrame:
    """``key, n_bytes, spans, kept`` for each row.

    ``spans`` lists ``start, end`` of the removed bytes: those in any ``length``
    bytes that also start elsewhere, in the same text or another. ``kept`` is
    the UTF-8 text without them, as bytes, since a cut may split a character.
    Null and short texts lose nothing. A text repeated as a whole goes entirely.
    """
    parsed = _named(docs, text, length)
    names = (parsed.groupBy("name").agg(F.count(F.lit(1)).alias("phrases"), F.max("recurs").alias("recurs"))
             .where((F.col("phrases") > 1) | F.col("recurs"))
             .select("name", (F.col("phrases") > name_phrases).alias("crowded")))
    shared = parsed.drop("recurs").join(names, "name")
    texts = _packed(docs, key, text)
    dictionary = _dictionary(texts, shared, length)
    found = _repeats_by_name(dictionary, length)
    if not names.where("crowded").isEmpty():
        found = found.unionByName(_repeats_by_suffix(dictionary, length))
    repeats = stored(found).groupBy("node").agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("runs"))

    def cut(batches):
        expand = zstandard.ZstdDecompressor()
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in portions(batches):
            sizes, spans, kept = [], [], []
            for packed, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                body, removed = expand.decompress(packed), []
                for run in runs or []:
                    if removed and run["from"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], run["to"] + length)
                    else:
                        removed.append({"start": run["from"], "end": run["to"] + length})
                edges = [0, *[at for r in removed for at in (r["start"], r["end"])], len(body)]
                sizes.append(len(body))
                spans.append(removed)
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                ["key", "n_bytes", "spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return (texts.join(repeats, "node", "left").select("key", "packed", "runs")
            .mapInArrow(cut, f"key {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("key", key))
