"""Compile regular expressions into one deterministic automaton over single bytes.

Supported: literals, ``\\`` before a literal or in ``\\xHH``, classes such as
``[a-z0-9_]``, groups, ``|``, ``?``, ``*``, ``+``, ``{m,}`` and ``{m,n}``.
Subset construction makes the automaton and merging of equivalent states
shrinks it, so that a scan costs one table look-up a byte however many
patterns there are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

BYTES = 256
_BOUNDS = re.compile(r"\{([0-9]+)(,?)([0-9]*)\}")


@dataclass(frozen=True)
class Automaton:
    """``rows[state][byte]`` is the next state. States from ``accepting`` on complete the patterns ``found[state]``.

    State ``start`` is where scans begin; from ``dead`` (-1 where there is none) nothing can match any more.
    """

    rows: list[list[int]]
    found: list[tuple[int, ...]]
    start: int
    accepting: int
    dead: int


class _Parser:
    """Turns a pattern into nested tuples: ("set", bytes), ("cat", parts), ("alt", parts), ("rep", part, least, most)."""

    def __init__(self, pattern: str, ignore_case: bool):
        self._text, self._at, self._ignore_case = pattern, 0, ignore_case

    def parse(self) -> tuple:
        node = self._choice()
        if self._at < len(self._text):
            raise ValueError(f"unexpected {self._text[self._at]!r} in {self._text!r}")
        return node

    def _peek(self) -> str:
        return self._text[self._at:self._at + 1]

    def _take(self) -> str:
        self._at += 1
        return self._text[self._at - 1]

    def _choice(self) -> tuple:
        options = [self._sequence()]
        while self._peek() == "|":
            self._take()
            options.append(self._sequence())
        return options[0] if len(options) == 1 else ("alt", options)

    def _sequence(self) -> tuple:
        parts = []
        while self._peek() not in ("", "|", ")"):
            parts.append(self._repeated(self._single()))
        return ("cat", parts)

    def _repeated(self, node: tuple) -> tuple:
        counts = {"?": (0, 1), "*": (0, None), "+": (1, None)}
        while self._peek() and self._peek() in "?*+{":
            if self._peek() == "{":
                bounds = _BOUNDS.match(self._text, self._at)
                least = int(bounds[1])
                most = int(bounds[3]) if bounds[3] else None if bounds[2] else least
                self._at = bounds.end()
            else:
                least, most = counts[self._take()]
            node = ("rep", node, least, most)
        return node

    def _single(self) -> tuple:
        ch = self._take()
        if ch == "(":
            node = self._choice()
            self._take()
            return node
        if ch == "[":
            return self._class()
        return self._set({self._literal(ch)})

    def _literal(self, ch: str) -> int:
        if ch != "\\":
            return ord(ch)
        if self._peek() != "x":
            return ord(self._take())
        self._at += 3
        return int(self._text[self._at - 2:self._at], 16)

    def _class(self) -> tuple:
        members: set[int] = set()
        while self._peek() != "]":
            low = high = self._literal(self._take())
            if self._peek() == "-" and self._text[self._at + 1] != "]":
                self._take()
                high = self._literal(self._take())
            members.update(range(low, high + 1))
        self._take()
        return self._set(members)

    def _set(self, members: set[int]) -> tuple:
        if self._ignore_case:
            members = members | {m ^ 32 for m in members if chr(m).isascii() and chr(m).isalpha()}
        return ("set", frozenset(members))


def parse(pattern: str, ignore_case: bool = False) -> tuple:
    return _Parser(pattern, ignore_case).parse()


def reverse(node: tuple) -> tuple:
    """The pattern of the same texts read backwards."""
    if node[0] == "cat":
        return ("cat", [reverse(part) for part in reversed(node[1])])
    if node[0] == "alt":
        return ("alt", [reverse(part) for part in node[1]])
    return node if node[0] == "set" else ("rep", reverse(node[1]), *node[2:])


class _Nondeterministic:
    """States with free moves (``free``) and moves on a set of bytes (``moves``)."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset, int] | None] = []

    def new(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, node: tuple, start: int) -> int:
        """Build ``node`` from state ``start`` on; returns the state that it ends in."""
        kind = node[0]
        if kind == "set":
            stop = self.new()
            self.moves[start] = (node[1], stop)
            return self._after(stop)
        if kind == "cat":
            for part in node[1]:
                start = self.add(part, start)
            return start
        stop = self.new()
        if kind == "alt":
            for part in node[1]:
                self.free[self.add(part, self._after(start))].append(stop)
            return self._after(stop)
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            again = self._after(start)
            self.free[self.add(part, self._after(again))].append(again)
            self.free[again].append(stop)
        else:
            for _ in range(most - least):
                self.free[start].append(stop)
                start = self.add(part, self._after(start))
            self.free[start].append(stop)
        return self._after(stop)

    def _after(self, state: int) -> int:
        fresh = self.new()
        self.free[state].append(fresh)
        return fresh

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return frozenset(seen)


def _merge_equal(table: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Group of each state; states in a group accept the same patterns after any further bytes."""
    groups = labels
    while True:
        _, finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == groups.max():
            return groups
        groups = finer


def build(patterns: list[tuple], anywhere: bool) -> Automaton:
    """One automaton for parsed patterns that may begin at every byte (``anywhere``) or only at the first."""
    machine = _Nondeterministic()
    begins = [machine.new() for _ in patterns]
    ends = {machine.add(node, begin): i for i, (node, begin) in enumerate(zip(patterns, begins))}
    # Bytes that no pattern tells apart share a column while the states are found.
    sets = {move[0] for move in machine.moves if move}
    kinds, column = np.unique([[b in s for s in sets] for b in range(BYTES)], axis=0, return_inverse=True)
    column = column.ravel()
    samples = [int(np.argmax(column == c)) for c in range(len(kinds))]
    first = machine.closure(set(begins))
    numbers, todo, table = {first: 0}, [first], []
    for states in todo:
        row = []
        for byte in samples:
            moved = {m[1] for s in states if (m := machine.moves[s]) and byte in m[0]}
            after = machine.closure(moved) | (first if anywhere else frozenset())
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    found = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]
    # Accepting states get the highest labels, and so the highest numbers.
    labels = {f: i for i, f in enumerate(sorted(set(found)))}
    groups = _merge_equal(np.array(table), np.array([labels[f] for f in found]))
    members = [int(np.argmax(groups == g)) for g in range(groups.max() + 1)]
    rows = [groups[np.array(table[m])][column].tolist() for m in members]
    accepts = [found[m] for m in members]
    dead = next((i for i, row in enumerate(rows) if not accepts[i] and set(row) == {i}), -1)
    return Automaton(rows, accepts, int(groups[0]), sum(not a for a in accepts), dead)
