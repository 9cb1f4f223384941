"""Secrets in texts, found for all rules in one pass over the bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.automaton import Automaton, parse
from starmart.sources.tables import read_source


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    Matches are leftmost, as long as possible, and don't overlap within a
    kind.  One is dropped if it has fewer than ``min_length`` characters, or
    fewer than ``min_tail`` from the first place where it could have ended.
    """

    kind: str
    pattern: str
    min_length: int = 0
    min_tail: int = 0
    ignore_case: bool = False


RULES = (
    # The value starts where the pattern could first end, so min_tail is about the value.
    Rule(
        "assign",
        "(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]+",
        min_tail=6,
        ignore_case=True,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    # A run of six is enough to look closer; shorter runs are too common in words.
    Rule("hex", "[0-9a-f]{6}[0-9a-f]*", min_length=24),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    """Finds the spans of all rules in a text's bytes.

    The joint automaton tells where some match first ends.  Only there, the
    rule's own automata run back to the leftmost start and on to the last end.
    """

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        trees = [parse(r.pattern, r.ignore_case) for r in rules]
        self.all = Automaton(trees, anywhere=True)
        self.ahead = [Automaton([t], anywhere=False) for t in trees]
        self.back = [Automaton([parse(r.pattern, r.ignore_case, backwards=True)], anywhere=False) for r in rules]

    @staticmethod
    def _ends(automaton: Automaton, data: bytes) -> tuple[int, int]:
        """Lengths of the shortest and the longest match that begins with ``data``'s first byte."""
        state, shortest, longest = automaton.start, 0, 0
        for n, byte in enumerate(data, 1):
            state = automaton.step[state + automaton.classes[byte]]
            if state >= automaton.accepting:
                shortest, longest = shortest or n, n
            elif state == automaton.dead:
                break
        return shortest, longest

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, rule number, end)`` in bytes, in order."""
        step, accepting, width, accepted = self.all.step, self.all.accepting, self.all.width, self.all.accepted
        state, done, found = self.all.start, [0] * len(self.rules), []
        for end, byte_class in enumerate(data.translate(self.all.classes), 1):
            state = step[state + byte_class]
            if state >= accepting:
                for i in accepted[state // width]:
                    if end <= done[i]:
                        continue
                    _, before = self._ends(self.back[i], memoryview(data)[done[i] : end][::-1])
                    if before:
                        start = end - before
                        shortest, longest = self._ends(self.ahead[i], memoryview(data)[start:])
                        done[i] = start + longest
                        if longest >= self.rules[i].min_length and longest - shortest + 1 >= self.rules[i].min_tail:
                            found.append((start, i, done[i]))
        return sorted(found)


def _characters(data: bytes, spans: list[tuple[int, int, int]], rules: Sequence[Rule]) -> list[dict]:
    """The spans counted in code points.  Matches are ASCII, so only what lies before them needs decoding."""
    out, at, chars = [], 0, 0
    for start, i, end in spans:
        chars, at = chars + len(data[at:start].decode()), start
        out.append({"kind": rules[i].kind, "start": chars, "end": chars + end - start})
    return out


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """``array<struct<kind, start, end>>`` of a text's secrets, by start, then in the order of ``rules``.

    Positions are code points from 0, ends exclusive.  Null and empty texts
    have none.
    """

    scanner = Scanner(rules)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch.cast(pa.binary()))
            yield pa.array([_characters(t, scanner.spans(t), rules) for t in texts], kind)

    return spans(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def scan_documents(spark, source_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed."""
    found = read_source(spark, source_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    kinds = F.col("found")["kind"]
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans")
    )
