"""Regular expressions as one deterministic automaton over bytes.

``compile_rules`` turns rule patterns into a nondeterministic automaton, makes
it deterministic by subset construction, merges equal states, and lays the
transitions out as one flat array. Patterns are ASCII and use literals, sets,
groups, ``|``, ``?``, ``*``, ``+`` and ``{m,n}``.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

Arrow = tuple[frozenset[int], int]


class _Graph:
    """States with arrows on byte sets and free moves."""

    def __init__(self):
        self.arrows: list[list[Arrow]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.arrows.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, items, start: int, backwards: bool) -> int:
        """Append parsed ``items`` after ``start``; returns the state at their end."""
        for kind, value in (reversed(items) if backwards else items):
            if kind is op.LITERAL:
                start = self._step(start, frozenset([value]))
            elif kind is op.IN:
                start = self._step(start, _members(value))
            elif kind is op.SUBPATTERN:
                start = self.add(list(value[3]), start, backwards)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(list(branch), start, backwards)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                start = self._repeat(start, value, backwards)
            else:
                raise ValueError(f"unsupported in a rule: {kind}")
        return start

    def _step(self, start: int, on: frozenset[int]) -> int:
        end = self.state()
        self.arrows[start].append((on, end))
        return end

    def _repeat(self, start: int, value, backwards: bool) -> int:
        least, most, items = value
        for _ in range(least):
            start = self.add(list(items), start, backwards)
        if most is op.MAXREPEAT:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(list(items), loop, backwards)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            start = self.add(list(items), start, backwards)
            self.free[start].append(end)
        return end


def _members(parts) -> frozenset[int]:
    found = set()
    for kind, value in parts:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"unsupported in a set: {kind}")
    return frozenset(found)


class Automaton:
    """Transitions as one list: ``table[state + byte]`` is the next state (a multiple of 256).

    States from ``accepting`` on end a match; ``rules`` gives the rules that
    they end, by number.
    """

    def __init__(self, table: list[int], accepting: int, rules: dict[int, tuple[int, ...]], start: int):
        self.table, self.accepting, self.rules, self.start = table, accepting, rules, start


def compile_rules(patterns: list[str], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """One automaton for all ``patterns``. With ``anywhere`` a match may start at
    any byte, else at the first only; with ``backwards`` it reads matches from
    their last byte to their first."""
    graph = _Graph()
    start, ends = graph.state(), {}
    for rule, pattern in enumerate(patterns):
        first = graph.state()
        graph.free[start].append(first)
        ends[graph.add(list(_parser.parse(pattern)), first, backwards)] = rule

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for following in graph.free[todo.pop()]:
                if following not in seen:
                    seen.add(following)
                    todo.append(following)
        return frozenset(seen)

    # Bytes that every arrow treats alike behave alike: one column of moves each.
    alike: dict[tuple[bool, ...], int] = {}
    sets = {on for arrows in graph.arrows for on, _ in arrows}
    column = [alike.setdefault(tuple(byte in on for on in sets), len(alike)) for byte in range(256)]
    columns = {on: {column[byte] for byte in on} for on in sets}

    origin = closed({start})
    numbers, moves, todo = {origin: 0}, [], [origin]
    for states in todo:
        reached: list[set[int]] = [set() for _ in alike]
        for state in states:
            for on, end in graph.arrows[state]:
                for k in columns[on]:
                    reached[k].add(end)
        row = []
        for ends_here in reached:
            following = closed(ends_here) | (origin if anywhere else frozenset())
            if following not in numbers:
                numbers[following] = len(numbers)
                todo.append(following)
            row.append(numbers[following])
        moves.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]

    # Merge states that accept the same rules and lead to merged states alike.
    kinds: dict[object, int] = {}
    group = [kinds.setdefault(a, len(kinds)) for a in accepts]
    while True:
        kinds = {}
        finer = [kinds.setdefault((group[k], *[group[n] for n in row]), len(kinds)) for k, row in enumerate(moves)]
        if len(kinds) == len(set(group)):
            break
        group = finer
    chosen = {g: k for k, g in reversed(list(enumerate(group)))}
    order = sorted(chosen, key=lambda g: bool(accepts[chosen[g]]))
    place = {g: 256 * k for k, g in enumerate(order)}
    table = [place[group[moves[chosen[g]][k]]] for g in order for k in column]
    rules = {place[g]: accepts[chosen[g]] for g in order if accepts[chosen[g]]}
    return Automaton(table, min(rules, default=len(table)), rules, place[group[0]])
