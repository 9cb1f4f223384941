"""Periodic runs of words: stretches that repeat a sequence of words over and over.

A suffix automaton knows which sequences of words recur.  Words are taken one by
one, and each recolours the way from its state to the root with its own position,
so that a state's colour is where its sequences last ended.  Where the way
changes colour, the distance between the old end and the new one is a period if
the state's sequence is at least as long: the text ends in a square there.  Each
new square is extended to the whole run.

The recoloured ways are kept as in a link-cut tree of heavy paths.  The automaton
doesn't change any more then, so a path needs only a stack of its colours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # odd numbers without a pattern
RUN = "struct<start: bigint, length: bigint, period: bigint>"


class _Automaton:
    """Suffix automaton of a sequence: each state's longest length, its suffix link, and the state of each prefix."""

    def __init__(self, words: list[int]):
        after, links, lengths, prefixes = [{}], [-1], [0], []
        last = 0
        for word in words:
            state, at = len(after), last
            after.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            while at >= 0 and word not in after[at]:
                after[at][word] = state
                at = links[at]
            if at >= 0:
                onto = after[at][word]
                if lengths[onto] > lengths[at] + 1:
                    copy = len(after)
                    after.append(after[onto].copy())
                    links.append(links[onto])
                    lengths.append(lengths[at] + 1)
                    while at >= 0 and after[at].get(word) == onto:
                        after[at][word] = copy
                        at = links[at]
                    links[onto] = onto = copy
                links[state] = onto
            prefixes.append(state)
            last = state
        self.links, self.lengths, self.prefixes = links, lengths, prefixes

    def path_heads(self) -> list[int]:
        """The top of each state's heavy path in the tree of suffix links."""
        links, by_length = self.links, np.argsort(self.lengths, kind="stable").tolist()
        below, heavy, heads = [1] * len(links), [0] * len(links), [0] * len(links)
        for state in reversed(by_length[1:]):
            parent = links[state]
            below[parent] += below[state]
            if not heavy[parent] or below[state] > below[heavy[parent]]:
                heavy[parent] = state
        for state in by_length[1:]:
            parent = links[state]
            heads[state] = heads[parent] if parent and heavy[parent] == state else state
        return heads


def _squares(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(end, period, start)``: for each word that ends a square, how far to the left its period reaches."""
    automaton = _Automaton(words)
    links, lengths, heads = automaton.links, automaton.lengths, automaton.path_heads()
    colours: dict[int, list[tuple[int, int]]] = {}  # of each path, by its top: (length down to which, last end)
    for end, state in enumerate(automaton.prefixes):
        below = -1  # colour at the top of the path that the way came from
        while state:
            top, length = heads[state], lengths[state]
            stack = colours.setdefault(top, [])
            above = stack[-1][1] if stack else -1
            while stack:
                down_to, old_end = stack[-1]
                common = min(down_to, length)
                # A colour that reaches down to the path below has been met there, with a longer sequence.
                if end - old_end <= common and (down_to < length or old_end != below):
                    yield end, end - old_end, old_end - common + 1
                if down_to <= length:
                    stack.pop()
                if down_to >= length:
                    break
            stack.append((length, end))
            state, below = links[top], above


def _runs(words: list[int], least_exponent: int, least_length: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs in one sequence."""
    known: dict[int, int] = {}  # where the latest run of each period ends
    for end, period, start in _squares(words):
        if known.get(period, -1) >= end:
            continue
        stop = end + 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        known[period] = stop - 1
        if stop - start >= max(least_length, least_exponent * period):
            yield start, stop - start, period


def _stretches(codes: np.ndarray, least_exponent: int, least_length: int) -> list[tuple[int, int]]:
    """Parts of a text outside which no run can lie, found without the automaton.

    After its first period, a run has every few words in a row a second time, at
    most a period later.  So it holds as many such places, one after the other, as
    its length allows for, and places that are fewer or farther from their
    forerunners can be struck off until nothing changes.
    """
    gram = min(3, *(max(least_length, least_exponent * q) - q for q in range(1, least_length + 1)))
    n = len(codes) - gram + 1
    if n < 2:
        return []
    keys = sum(codes[i : i + n] * _MIX[i] for i in range(gram))  # equal keys of different words only add places to look at
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    distance = np.full(n, len(codes))
    distance[order[again + 1]] = order[again + 1] - order[again]
    places = np.sort(order[again + 1])
    while len(places):
        edges = np.flatnonzero(np.diff(places) > 1) + 1
        starts, stops = np.append(0, edges), np.append(edges, len(places))
        longest = (stops - starts + gram - 1) // (least_exponent - 1)  # period that fits
        near = distance[places] <= np.repeat(longest, stops - starts)
        if near.all():
            # One word more at both ends shows where the run ends.
            low, high = places[starts] - longest - 1, places[stops - 1] + gram + 1
            parts: list[tuple[int, int]] = []
            for a, b in zip(np.maximum(low, 0).tolist(), high.tolist()):
                if parts and a < parts[-1][1]:
                    a, b = parts[-1][0], max(b, parts.pop()[1])
                parts.append((a, min(b, len(codes))))
            return parts
        places = places[near]
    return []


def find_runs(words: list, least_exponent: int = 4, least_length: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run in ``words``, by start, then period.

    A run keeps its smallest period, is at least ``least_exponent`` (2 or more)
    periods and ``least_length`` words long, and can't be extended.
    """
    numbers = dict(zip(dict.fromkeys(words), range(len(words))))
    codes = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    found = []
    for low, high in _stretches(codes, least_exponent, least_length):
        part = codes[low:high].tolist()
        found += [(low + start, length, period) for start, length, period in _runs(part, least_exponent, least_length)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(text: Column, least_exponent: int = 4, least_length: int = 6) -> Column:
    """``struct<runs, text>``: a text's runs, and its words without those that only repeat.

    Words are separated by ASCII white space and numbered from 0.  A word stays
    unless some run contains it after its first period; those that stay are
    joined by one space.  Null and empty texts have no words and give an empty text.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, text: string>")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            runs, texts = [], []
            for value in batch.cast(pa.large_binary()):
                words = (value.as_py() or b"").split()
                found = find_runs(words, least_exponent, least_length)
                if found:
                    stays = np.ones(len(words), bool)
                    for start, length, period in found:
                        stays[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(words))
            yield pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())], ["runs", "text"])

    return collapse(text)
