"""One deterministic automaton for many patterns over bytes.

Patterns are joined into one nondeterministic automaton, made deterministic by
subset construction, minimised by partition refinement and stored as one flat
array of transitions.  A text is then read once, whatever the number of
patterns.  Patterns may use literals, ``\\`` before a literal, classes such as
``[A-Za-z_-]``, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_EMPTY = frozenset()


class _Parser:
    """Reads a pattern into nested tuples: ("set", bytes), ("seq", ...), ("or", ...), ("many", x), ("maybe", x)."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.rest, self.ignore_case = list(reversed(pattern)), ignore_case

    def alternatives(self) -> tuple:
        options = [self.sequence()]
        while self.rest and self.rest[-1] == "|":
            self.rest.pop()
            options.append(self.sequence())
        return ("or", *options)

    def sequence(self) -> tuple:
        parts = []
        while self.rest and self.rest[-1] not in "|)":
            parts.append(self.repeated(self.atom()))
        return ("seq", *parts)

    def atom(self) -> tuple:
        c = self.rest.pop()
        if c == "(":
            inner = self.alternatives()
            self.rest.pop()
            return inner
        if c != "[":
            return self.letters(self.rest.pop() if c == "\\" else c)
        found = ""
        while (c := self.rest.pop()) != "]":
            if self.rest[-1] == "-" and self.rest[-2] != "]":
                self.rest.pop()
                found += "".join(map(chr, range(ord(c), ord(self.rest.pop()) + 1)))
            else:
                found += c
        return self.letters(found)

    def letters(self, found: str) -> tuple:
        return ("set", frozenset((found + (found.swapcase() if self.ignore_case else "")).encode("ascii")))

    def repeated(self, x: tuple) -> tuple:
        while self.rest and self.rest[-1] in "?*+{":
            c = self.rest.pop()
            if c == "{":
                n = ""
                while (c := self.rest.pop()) != "}":
                    n += c
                x = ("seq", *[x] * int(n))
            else:
                x = {"?": ("maybe", x), "*": ("maybe", ("many", x)), "+": ("many", x)}[c]
        return x


def _reversed(x: tuple) -> tuple:
    if x[0] == "set":
        return x
    parts = [_reversed(p) for p in x[1:]]
    return (x[0], *(reversed(parts) if x[0] == "seq" else parts))


@dataclass
class _Graph:
    """Nondeterministic automaton: moves on bytes and free moves, by state."""

    moves: list[tuple[frozenset, int]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append((_EMPTY, 0))
        self.free.append([])
        return len(self.free) - 1

    def add(self, x: tuple, start: int) -> int:
        """Add ``x`` after ``start``; returns its end."""
        kind, *parts = x
        if kind == "set":
            before, end = self.state(), self.state()
            self.free[start].append(before)
            self.moves[before] = (parts[0], end)
            return end
        if kind == "seq":
            for part in parts:
                start = self.add(part, start)
            return start
        end = self.state()
        for part in parts:
            first = self.state()
            self.free[start].append(first)
            last = self.add(part, first)
            self.free[last].append(end)
            if kind == "many":
                self.free[last].append(first)
        if kind == "maybe":
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            new = [s for s in self.free[todo.pop()] if s not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)


class Automaton:
    """``patterns`` as one minimal automaton.

    ``classes`` maps each byte to its class for ``bytes.translate``.  States
    are numbered in steps of the number of classes, so ``step[state + class]``
    is the next state; those from ``accepting`` on end a match of
    ``accepted[state // width]``.  Start in ``start``.  With ``anywhere`` a
    match may begin at any byte; otherwise state ``dead`` is never left.
    """

    def __init__(self, patterns: list[tuple], anywhere: bool):
        graph = _Graph()
        begin = graph.state()
        ends = {graph.add(x, begin): i for i, x in enumerate(patterns)}
        # Bytes that no pattern tells apart share a class.
        sets = list({s for s, _ in graph.moves if s})
        kinds = {}
        classes = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
        self.width = len(kinds)
        example = [classes.index(c) for c in range(self.width)]

        first = graph.closure([begin])
        numbers, order, rows = {first: 0}, [first], []
        for states in order:
            row = []
            for byte in example:
                to = graph.closure({t for s in states for chars, t in [graph.moves[s]] if byte in chars})
                to = to | first if anywhere else to
                if to not in numbers:
                    numbers[to] = len(order)
                    order.append(to)
                row.append(numbers[to])
            rows.append(row)
        accepted = [tuple(sorted(ends[s] for s in states if s in ends)) for states in order]
        self._minimise(np.array(rows), accepted, order.index(_EMPTY) if _EMPTY in numbers else None)
        self.classes = bytes(classes)

    def _minimise(self, table: np.ndarray, accepted: list[tuple[int, ...]], dead: int | None) -> None:
        ranks = {a: i for i, a in enumerate(sorted(set(accepted)))}  # non-accepting states come first
        group = np.array([ranks[a] for a in accepted])
        while True:
            _, refined = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
            refined = refined.reshape(-1)
            if refined.max() == group.max():
                break
            group = refined
        _, member = np.unique(refined, return_index=True)
        self.accepted = [accepted[i] for i in member]
        self.accepting = sum(not a for a in self.accepted) * self.width
        self.step = (refined[table[member]] * self.width).reshape(-1).tolist()
        self.start = int(refined[0]) * self.width
        self.dead = None if dead is None else int(refined[dead]) * self.width


def parse(pattern: str, ignore_case: bool = False, backwards: bool = False) -> tuple:
    tree = _Parser(pattern, ignore_case).alternatives()
    return _reversed(tree) if backwards else tree
