"""Find credentials in text with one automaton for all rules.

All rules are compiled into a single transition table, and one pass over a
text notes where matches end. A second table for each rule then walks back
from an end to the match's start, and the rule's check decides whether it
counts. Matches of a rule are the leftmost ones and don't overlap; a match
that fails its check still uses up its characters.

NULL and empty texts have no spans. Offsets count characters, the end is
exclusive. Repeated rows each get their own, equal, result. Other columns are
never read. Time grows with the text's length alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.automaton import Automaton, build, parse, reverse


@dataclass(frozen=True)
class Rule:
    """``pattern`` must end in a repeated class or a fixed character and not use ``?`` as a character."""

    kind: str
    pattern: str
    check: Callable[[re.Match], bool] = bool
    ignore_case: bool = False


def _at_least(chars: int, group: int = 0) -> Callable[[re.Match], bool]:
    return lambda match: len(match[group]) >= chars


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         _at_least(6, group=2), ignore_case=True),
    Rule("access", "AKIA[A-Z0-9]+", _at_least(20)),
    # Runs of hexadecimal digits never touch, so the short ones that ordinary words hold need not be noticed.
    Rule("hex", "[0-9a-f]{6,}", _at_least(24)),
)
# Formats that well-known services give their keys. Every rule that ends in a repeated class about doubles the table.
SERVICE_RULES = (
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", _at_least(40)),
    Rule("google", "AIza[A-Za-z0-9_-]+", _at_least(39)),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", _at_least(20)),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", _at_least(32)),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Scanner:
    """Finds the spans of all ``rules`` in a text."""

    def __init__(self, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES):
        nodes = [parse(rule.pattern, rule.ignore_case) for rule in rules]
        self._rules = rules
        self._forward = build(nodes, anywhere=True)
        self._back = [build([reverse(node)], anywhere=False) for node in nodes]
        self._exact = [re.compile(rule.pattern, re.ASCII | re.IGNORECASE * rule.ignore_case) for rule in rules]

    def _ends(self, data: bytes) -> dict[int, list[int]]:
        """By rule, the last position of each stretch in which the rule stays complete."""
        rows, found, accepting = self._forward.rows, self._forward.found, self._forward.accepting
        state, ends = self._forward.start, {}
        for at, byte in enumerate(data):
            state = rows[state][byte]
            if state >= accepting:
                for rule in found[state]:
                    stops = ends.setdefault(rule, [])
                    if stops and stops[-1] == at:
                        stops.pop()
                    stops.append(at + 1)
        return ends

    @staticmethod
    def _start(back: Automaton, data: bytes, end: int, limit: int) -> int:
        """Start of the longest match that ends at ``end`` and begins at ``limit`` or later; -1 if there is none."""
        state, start = back.start, -1
        for at in range(end - 1, limit - 1, -1):
            state = back.rows[state][data[at]]
            if state >= back.accepting:
                start = at
            elif state == back.dead:
                break
        return start

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """Spans (kind, start, end), by start, then in the order of the rules."""
        if not text:
            return []
        # One byte a character: those beyond Latin-1 become "?", which no rule uses.
        data = text.encode("latin-1", "replace")
        spans = []
        for rule, stops in self._ends(data).items():
            used = 0
            for end in stops:
                start = self._start(self._back[rule], data, end, used)
                if start >= 0:
                    used = end
                    if self._rules[rule].check(self._exact[rule].fullmatch(text, start, end)):
                        spans.append((start, rule, end))
        return [(self._rules[rule].kind, start, end) for start, rule, end in sorted(spans)]


_SCANNERS: dict[tuple[Rule, ...], Scanner] = {}


def scanner(rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> Scanner:
    """The process's scanner for ``rules``, compiled once."""
    if rules not in _SCANNERS:
        _SCANNERS[rules] = Scanner(rules)
    return _SCANNERS[rules]


@F.arrow_udf(SPANS)
def _spans_of(texts: pa.Array) -> pa.Array:
    find = scanner().spans
    rows = ([dict(zip(("kind", "start", "end"), span)) for span in find(text.as_py())] for text in texts)
    return pa.array(rows, type=_ARROW_SPANS)


def secret_spans(text: Column | str) -> Column:
    """Array of the credentials found in a text column."""
    return _spans_of(text)
