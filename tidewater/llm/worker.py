"""Helpers for functions that run in Spark's Python workers."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def kept_in_worker(name: str, make):
    """``make()`` once in each Python worker process, shared by its later tasks."""
    held = sys.modules.setdefault("_tidewater_worker", types.ModuleType("_tidewater_worker")).__dict__
    if name not in held:
        held[name] = make()
    return held[name]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column as one array, and the offsets of its rows; null is empty."""
    strings = column.cast(pa.large_string()).fill_null("")
    _, starts, data = strings.buffers()
    offsets = np.frombuffer(starts, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds few texts at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last
