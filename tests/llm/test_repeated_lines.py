"""Shared lines against a plain count over all documents, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm import repeated_lines

SCHEMA = "doc_id long, text string, id long, keep string, high long"


def plain(rows, least=None):
    """For each (id, text): its number of lines, how many go, and what stays."""

    def key(line):
        stripped = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in stripped)

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = []
        for line in lines:
            ids = holders[key(line)]
            largest = max((i for i in ids if i is not None), default=None)
            if len(key(line)) < 20 or len(ids) < 3 or doc == largest:
                stay.append(line)
        out.append((doc, text, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return out


@pytest.fixture(params=[(1, 10_000), (7, 3)], ids=["one range", "many ranges and small batches"])
def ranges(spark, request):
    """Ranges and batches that cut lines' runs of documents anywhere."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", request.param[0])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param[1])
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for k, v in old.items():
        spark.conf.set(k, v)


def texts():
    rng = random.Random(4)
    common = ["All rights reserved, more or less.", "Zwölf Boxkämpfer jagen Viktor", "été " * 5, "x" * 19, "y" * 20, "short", ""]
    pool = [f"line number {i} of the shared pool" for i in range(12)]
    made = []
    for i in range(60):
        lines = [common[0]] + rng.choices(common + pool, k=rng.randrange(0, 9)) + [f"only document {i} has this line"] * 2
        rng.shuffle(lines)
        made.append("\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) + "\r" for x in lines))
    return [None, "", "\n", common[0], "\n".join([common[0]] * 5000), *made]


def test_dropped_lines_match_plain_count(spark, ranges):
    rows = list(enumerate(texts()))
    # Repeated rows, one id with two texts, and rows without an id.
    rows += [rows[10], (11, rows[12][1]), (None, rows[13][1]), (None, rows[14][1])]
    docs = spark.createDataFrame([(i, t, i, "a", 1) for i, t in rows], SCHEMA).repartition(5)
    want = plain(rows)
    got = repeated_lines.drop_repeated_lines(docs)
    assert got.schema.names == docs.schema.names
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "", r[1] is None)
    assert sorted([(r.doc_id, r.text) for r in got.collect()], key=key) == sorted(
        [(d, None if t is None else kept) for d, t, _, _, kept in want], key=key
    )


def test_documents_table(spark, tmp_path):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in repeated_lines.count_documents(spark, str(tmp_path)).collect()}
    assert got == {(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, _, n, gone, kept in plain(rows)}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert repeated_lines.count_documents(spark, str(tmp_path)).collect() == []
