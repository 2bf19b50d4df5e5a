"""Find credentials in text with one automaton for all rules.

Every byte of a text is read once; the automaton reports where some rule's
match ends, and reading backwards from there finds where it starts. Matches of
a rule are the leftmost that don't overlap, as long as possible. Matches that
are too short are dropped after that, as a search would consume them.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.automaton import Automaton, compile_rules
from tidewater.llm.worker import kept_in_worker, portions


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int
    # Only this many last characters, up to the first of other kind, count towards ``least``.
    value: str | None = None


def _either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(_either_case(word) for word in ("password", "passwd", "secret", "token", "api_?key"))
_VALUE = "A-Za-z0-9+/_.=-"

# The first three are the general kinds; the others know one issuer's format.
RULES = (
    Rule("assign", rf"(?:{_NAMES})[\"']? *[:=] *[\"']?[{_VALUE}]+", 6, _VALUE),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    """Automata for a list of rules: one forwards for all, one backwards for each."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.forwards = compile_rules([rule.pattern for rule in rules])
        self.backwards = [compile_rules([rule.pattern], anywhere=False, backwards=True) for rule in rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in code points, by start and then by rule."""
        data = text.encode("utf-8", "surrogatepass")
        found = []
        done = [0] * len(self.rules)
        for rule, end in self._ends(data):
            start = _first_start(self.backwards[rule], data, end, done[rule])
            if start < end:
                done[rule] = end
                if self._long_enough(self.rules[rule], data[start:end]):
                    found.append((start, rule, end))
        found.sort()
        if text.isascii():
            return [(self.rules[rule].kind, start, end) for start, rule, end in found]
        at = {edge: len(data[:edge].decode("utf-8", "surrogatepass")) for s, _, e in found for edge in (s, e)}
        return [(self.rules[rule].kind, at[start], at[end]) for start, rule, end in found]

    def _ends(self, data: bytes) -> list[tuple[int, int]]:
        """``(rule, end)`` of the longest matches: where a rule matches up to a byte but not on to the next."""
        machine = self.forwards
        table, accepting, state = machine.table, machine.accepting, machine.start
        ends, open_now = [], ()
        for position, byte in enumerate(data):
            state = table[state + byte]
            if state >= accepting or open_now:
                now = machine.rules.get(state, ())
                ends.extend((rule, position) for rule in open_now if rule not in now)
                open_now = now
        ends.extend((rule, len(data)) for rule in open_now)
        return ends

    @staticmethod
    def _long_enough(rule: Rule, match: bytes) -> bool:
        if rule.value is None:
            return len(match) >= rule.least
        separator = min(at for at in (match.find(b":"), match.find(b"=")) if at >= 0)
        return len(match[separator + 1:].lstrip(b" ").lstrip(b"\"'")) >= rule.least


def _first_start(machine: Automaton, data: bytes, end: int, floor: int) -> int:
    """The least start from ``floor`` on of a match that ends at ``end``."""
    state, first = machine.start, end
    table, accepting = machine.table, machine.accepting
    dead = next((s for s in range(0, len(table), 256) if s < accepting and set(table[s:s + 256]) == {s}), -1)
    for position in range(end - 1, floor - 1, -1):
        state = table[state + data[position]]
        if state == dead:
            break
        if state >= accepting:
            first = position
    return first


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key, secrets`` for each row; ``secrets`` lists ``kind, start, end`` (code points,
    end exclusive) by start. Null and empty texts have none."""
    def scan(batches):
        scanner = kept_in_worker(f"secret scanner {hash(rules)}", lambda: Scanner(rules))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in portions(batches):
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in scanner.spans(body or "")]
                     for body in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["key", "secrets"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text)
            .mapInArrow(scan, f"key {kind}, secrets array<struct<kind:string,start:long,end:long>>")
            .withColumnRenamed("key", key))


def mask_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars", mask: str = "[secret]",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``length``, where
    present, is the new text's length. Other columns and rows stay as they are."""
    def masked(scanner: Scanner, body: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in scanner.spans(body or ""):
            if end > at:
                parts.extend([body[at:start], mask] if start >= at else [])
                at = end
        return body if not parts else "".join([*parts, body[at:]])

    def rewrite(batches):
        scanner = kept_in_worker(f"secret scanner {hash(rules)}", lambda: Scanner(rules))
        for batch in portions(batches):
            names = batch.schema.names
            bodies = [masked(scanner, body) for body in batch.column(names.index(text)).to_pylist()]
            changed = {text: pa.array(bodies, pa.string())}
            if length in names:
                changed[length] = pa.array([None if b is None else len(b) for b in bodies], pa.int64())
            yield pa.RecordBatch.from_arrays([changed.get(n, batch.column(k)) for k, n in enumerate(names)], names)

    return docs.mapInArrow(rewrite, docs.schema)
