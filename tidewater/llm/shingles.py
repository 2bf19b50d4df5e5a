"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_ODD = 0x9E3779B97F4A7C15


def shingle_runs(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words in turn, with A-Z in lower case, and its
    length in bytes. A shorter text is one run of all its words; without words it has none."""
    # Both bytes methods act on ASCII alone: A-Z, and the white space that separates words.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(size, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not size:
        return hashes, np.zeros(0, np.int64)
    ends = np.cumsum([0, *map(len, words)])
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs += hashes[k:len(words) - size + 1 + k] * np.uint64(_ODD * (2 * k + 1) % (1 << 64))
    runs ^= runs >> np.uint64(31)
    runs *= _MIX
    return runs ^ runs >> np.uint64(29), ends[size:] - ends[:-size]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words."""
    return np.unique(shingle_runs(text, size)[0])
