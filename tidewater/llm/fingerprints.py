"""Document fingerprints: bucket counts of hashed byte triplets, by quartile.

Six triplets of every five-byte window are hashed into buckets. A fingerprint
holds two bits for each bucket, the quartile of its count, and the length on a
logarithmic scale. Similar texts fill similar buckets, so their fingerprints
differ little.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.neighbours import map_with_next
from tidewater.llm.worker import portions

BUCKETS = 256
# Pairs of earlier bytes that form a triplet with the last byte of a window.
_PAIRS = ((1, 2), (1, 3), (2, 3), (2, 4), (1, 4), (3, 4))
_BLOCK = 1 << 16
# Difference at which texts count as wholly unlike.
_UNLIKE = 256
_QUARTILE_COST = np.array([[0, 1, 2, 6], [1, 0, 1, 2], [2, 1, 0, 1], [6, 2, 1, 0]], np.int64)


def bucket_counts(data: bytes) -> np.ndarray:
    """How many hashed triplets of ``data`` fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(len(data) - 4, 0), _BLOCK):
        part = np.frombuffer(data, np.uint8, min(_BLOCK + 4, len(data) - start), start).astype(np.uint32)
        last = part[4:]
        for salt, (near, far) in enumerate(_PAIRS):
            triple = last | part[4 - near:-near] << 8 | part[4 - far:-far] << 16
            mixed = (triple + np.uint32(salt << 24)) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> 24, minlength=BUCKETS)
    return counts


def fingerprint(data: bytes) -> str:
    """Hexadecimal digest: a length byte, then two bits for each bucket. Equal bytes give equal digests."""
    counts = bucket_counts(data)
    edges = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > edges).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = (quartiles << np.array([6, 4, 2, 0], np.uint8)).sum(1, dtype=np.uint8)
    length = min(255, round(8 * math.log2(len(data) + 1)))
    return bytes([length]).hex() + packed.tobytes().hex()


def difference(one: str, other: str) -> int:
    """Bounded difference score of two digests, from 0 (alike) to ``_UNLIKE``."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    shifts = np.array([6, 4, 2, 0], np.uint8)
    quartiles = [(x[1:, None] >> shifts & 3).ravel() for x in (a, b)]
    lengths = abs(int(a[0]) - int(b[0]))
    return min(_UNLIKE, int(_QUARTILE_COST[quartiles[0], quartiles[1]].sum()) + (lengths if lengths > 1 else 0))


def likeness(one: str, other: str) -> float:
    """1 for equal digests, 0 from the greatest difference on."""
    return 1 - difference(one, other) / _UNLIKE


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint`` for each row; null texts have the fingerprint of the empty text."""
    def digest(batches):
        for batch in portions(batches):
            found = [fingerprint((body or "").encode()) for body in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(digest, f"key {kind}, fingerprint string").withColumnRenamed("key", key)


def edit_resistance(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints take an edit: each text against itself with its last quarter
    replaced by the start of the next document, and against that next document."""
    def compare(body: str, following: str) -> tuple:
        cut = len(body) // 4
        edited = (body[:len(body) - cut] + following[:cut]).encode()
        own, changed = fingerprint(body.encode()), fingerprint(edited)
        return (len(body), hashlib.sha256(edited).hexdigest(), own, changed,
                likeness(own, changed), likeness(own, fingerprint(following.encode())))

    return map_with_next(docs, key, text, compare,
                         "n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")
