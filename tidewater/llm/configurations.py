"""Which lengths to pack together: a configuration linear program over a length histogram.

A configuration is a multiset of lengths that fits one sequence. The program
asks for the fewest sequences that hold every piece. Multiplicative weights
solve it: each length's price falls as it is covered, knapsack dynamic
programming finds the configuration worth most at current prices, and that one
is used for a share of what its scarcest length has left. Steps are whole
numbers, so the solution comes out rounded down; best fit packs the remainder.
All of it works on counts by length, so the work doesn't grow with the corpus.
"""

from __future__ import annotations

import numpy as np

CANDIDATES = 192
ROUNDS = 4000
STEP = 0.5
RATE = 2.0


def best_configuration(lengths: np.ndarray, values: np.ndarray, capacity: int) -> list[int]:
    """Indexes of the most valuable choice of ``lengths`` (each once) that fits ``capacity``."""
    worth = np.zeros(capacity + 1)
    taken = np.zeros((len(lengths), capacity + 1), bool)
    for k, (length, value) in enumerate(zip(lengths.tolist(), values.tolist())):
        better = worth[:capacity + 1 - length] + value
        taken[k, length:] = better > worth[length:]
        np.maximum(worth[length:], better, out=worth[length:])
    room, chosen = int(np.argmax(worth)), []
    for k in range(len(lengths) - 1, -1, -1):
        if taken[k, room]:
            chosen.append(k)
            room -= int(lengths[k])
    return chosen


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Pack ``length -> count``, longest first, each into the fullest sequence with room;
    equal sequences are handled together."""
    open_by_room: dict[int, list[list]] = {}
    for length in sorted(left, reverse=True):
        count = left[length]
        for room in sorted(r for r in open_by_room if r >= length):
            while count and open_by_room.get(room):
                group = open_by_room[room].pop()
                each = min(room // length, count)
                used = min(group[0], count // each)
                if used < group[0]:
                    open_by_room[room].append([group[0] - used, group[1]])
                open_by_room.setdefault(room - each * length, []).append([used, group[1] | {length: each}])
                count -= used * each
            if not count:
                break
        for each in (capacity // length, count % (capacity // length)):
            if each and count >= each:
                open_by_room.setdefault(capacity - each * length, []).append([count // each, {length: each}])
                count -= count // each * each
    return [(n, held) for groups in open_by_room.values() for n, held in groups if n]


def _sequences(made: list[tuple[int, dict[int, int]]]) -> int:
    return sum(sequences for sequences, _ in made)


def _rest(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    return best_fit({int(n): int(c) for n, c in zip(lengths, left) if c}, capacity)


def _priced(lengths: np.ndarray, left: np.ndarray, prices: np.ndarray, among: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length comes in the configuration worth most, with lengths from ``among`` only."""
    # A length may come several times in a sequence: offer it once, twice and four times over.
    offered = np.concatenate([among, among[left[among] >= 4], among[left[among] >= 16]])
    times = np.repeat([1, 2, 4], [len(among), (left[among] >= 4).sum(), (left[among] >= 16).sum()])
    fits = lengths[offered] * times <= capacity
    offered, times = offered[fits], times[fits]
    chosen = best_configuration(lengths[offered] * times, prices[offered] * times, capacity)
    held = np.zeros(len(lengths), np.int64)
    np.add.at(held, offered[chosen], times[chosen])
    return held


def configurations(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(sequences, {length: pieces in each})`` that hold every piece of ``length -> count``."""
    lengths = np.array(sorted(n for n in histogram if histogram[n]), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    left, used, plain = counts.copy(), [], None
    for _ in range(ROUNDS):
        prices = lengths * np.exp(RATE * (left / counts - 1))
        open_now = np.flatnonzero(left)
        if not len(open_now):
            break
        dearest = open_now[np.argsort(-prices[open_now] / lengths[open_now], kind="stable")]
        held = _priced(lengths, left, prices, dearest[:CANDIDATES], capacity)
        if plain is None and int(held @ lengths) < capacity:
            plain = used + _rest(lengths, left, capacity)
            # No packing has fewer: pieces of over half a sequence never share one.
            if _sequences(plain) <= max(-(-int(counts @ lengths) // capacity), counts[2 * lengths > capacity].sum()):
                return plain
        within = np.flatnonzero(held)
        most = int((left[within] // held[within]).min())
        step = min(most, max(1, int(STEP * (counts[within] / held[within]).min())))
        if not step:
            break
        left -= step * held
        used = [*used, (step, {int(lengths[k]): int(held[k]) for k in within})]
    used = used + _rest(lengths, left, capacity)
    # Where choices leave room, best fit alone may do better.
    return min([used, plain or used], key=_sequences)
