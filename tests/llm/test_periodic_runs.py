"""Runs of words against a search by definition, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import periodic_runs


def plain_runs(words, exponent=4, length=6):
    """Every maximal stretch of each period, with its smallest period alone."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(length, exponent * period) and (start == 0 or words[start - 1] != words[start - 1 + period]):
                found.setdefault((start, stop - start), period)
            start = max(start + 1, stop - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def sequences(seed):
    rng = random.Random(seed)
    for size in range(60):
        yield rng.choices("ab", k=size)
        yield rng.choices("abc", k=size)
        unit = rng.choices("abcdef", k=rng.randrange(1, 9))
        text = rng.choices("abcdef", k=rng.randrange(9)) + unit * rng.randrange(1, 9) + unit[: rng.randrange(len(unit))]
        yield text + rng.choices("abcdef", k=rng.randrange(9)) + (unit[:1] + ["x"]) * rng.randrange(6) + text[: rng.randrange(40)]
    yield ["a"] * 500
    yield (["a", "b"] * 4 + ["c"]) * 12


@pytest.mark.parametrize("exponent, length", [(4, 6), (2, 2), (3, 10)])
def test_runs_match_definition(exponent, length):
    for words in sequences(exponent):
        assert periodic_runs.find_runs(words, exponent, length) == plain_runs(words, exponent, length), words


def test_automaton_alone_finds_the_same_runs():
    for words in sequences(5):
        codes = [ord(w) for w in words]
        assert sorted(periodic_runs._runs(codes, 2, 2), key=lambda run: (run[0], run[2])) == plain_runs(words, 2, 2)


def test_long_sequences_take_few_steps_a_word():
    assert periodic_runs.find_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    words = np.random.default_rng(1).integers(0, 50, 500).tolist()
    assert periodic_runs.find_runs([-1, *words * 100]) == [(1, 50_000, 500)]


def test_texts_are_collapsed(spark):
    texts = [None, "", " \n", "one", "so so so so so", "No, so so so\tso so\nso. So", "é è " * 4 + "end", "a b c d " * 5 + "a a a a a a b", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.found.runs], r.found.text) for r in docs.select("doc_id", periodic_runs.collapse_runs(docs["text"]).alias("found")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert got[i] == (runs, " ".join(w for k, w in enumerate(words) if k not in gone))
    assert got[6] == ([(0, 8, 2)], "é è end")
