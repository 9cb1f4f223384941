"""Operators over whole tables against brute force, on small made-up tables with nulls, repeats and odd texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import decontaminate, neighbours, ppm, simhash, toxicity

WORDS = "the of and river stone light window garden paper silver morning winter bridge engine letter Über été".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def corpus(seed, n=60):
    rng = random.Random(seed)
    texts = [prose(rng, rng.randrange(5, 80)) for _ in range(n)]
    near = [t.replace(" the ", " a ", 1) + " end" for t in texts[:15]]
    return [None, "", " ", "word", "x" * 100_000, *texts, *near, *texts[:5]]


def documents(spark, texts):
    """Includes columns whose names the operators use for themselves."""
    rows = [(i, t, i, "x", "y", "z", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint long, word string, _id string, _md5 string, _fingerprint string"
    )


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK", 3)  # so that shared keys are cut into blocks
    texts = corpus(1)
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(zip(prints, group)))
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_some_table_covers_every_pair_within_the_distance(distance):
    rng = random.Random(5)
    masks = simhash.covering_masks(distance)
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), distance))
        assert any(mask & flipped == 0 for mask in masks)


def test_passages_match_a_plain_scan(spark):
    rng = random.Random(2)
    items = [prose(rng, 30).upper(), "Silver,  GARDEN", "", None, prose(rng, 12)]
    texts = corpus(3) + [f"so. {items[0]} and", "a silver garden", f"{items[4][:40]} cut", f"{items[4]} {items[4]}"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for text in texts:
        words, hit, found = split(text), set(), set()
        for item, window in ((i, split(t)[at : at + 10]) for i, t in enumerate(items) for at in range(max(1, len(split(t)) - 9))):
            for at in range(len(words) - len(window) + 1) if window else ():
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
        if hit:
            want[text] = (len(hit), sorted(found))
    docs = documents(spark, texts)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.text_md5: (r.n_hit, r["items"]) for r in decontaminate.passages(docs, table).collect()}
    named = {r.text: found[r.m] for r in docs.select("text", F.md5("text").alias("m")).collect() if r.m in found}
    assert named == want and len(found) == len(want)
    clean = decontaminate.drop_contaminated(docs, table)
    assert clean.count() == sum(t not in want for t in texts) and clean.columns == docs.columns
    assert decontaminate.drop_contaminated(docs, table.limit(0)).count() == len(texts)


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "WINDOW", 16)
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(300, 8)).round(2).tolist(), *[[1.0] * 8] * 40]
    odd = [None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)] + [(None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    x = np.array(vectors)
    want = set()
    for q in range(0, len(x), 20):
        scores = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), float(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == want
    few = neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert {(r.query_id, r.vec_id) for r in few} == {(0, 1), (0, 2)}
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def plain_stream(text):
    return b"\xff" * 5 + b" ".join((text or "").encode().lower().split()) + b"\xff"


def plain_chance(follow, context, byte):
    """Chance of a byte: each context that training holds, from the longest on, offers bytes that longer ones didn't."""
    chance, excluded = 1.0, set()
    for start in range(len(context) + 1):
        known = follow.get(context[start:], {})
        offered = {b: n for b, n in known.items() if b not in excluded}
        if offered:
            whole = sum(offered.values()) + len(offered)
            if byte in offered:
                return chance * offered[byte] / whole
            chance *= len(offered) / whole
            excluded |= set(offered)
    return chance / (256 - len(excluded))


def plain_follow(texts):
    follow = {}
    for stream in map(plain_stream, texts):
        for at in range(5, len(stream)):
            for start in range(at - 5, at + 1):
                follow.setdefault(stream[start:at], Counter())[stream[at]] += 1
    return follow


@pytest.mark.parametrize("share", [0, 1e-3, 1])
def test_language_model_scores_match_a_plain_model(spark, monkeypatch, share):
    """Whatever share of the grams is looked up in memory."""
    monkeypatch.setattr(ppm, "GRAM_SHARE", share)
    monkeypatch.setattr(ppm, "_SOLVED", 50)
    texts = corpus(5)
    docs = documents(spark, texts)
    model = ppm.learn(docs.where("doc_id % 3 > 0"))
    follow = plain_follow([t for i, t in enumerate(texts) if i % 3])
    rows = ppm.score(docs, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        stream = plain_stream(texts[row.doc_id])
        plain = sum(math.log10(plain_chance(follow, stream[at - 5 : at], stream[at])) for at in range(5, len(stream)))
        assert row.score == pytest.approx(plain)


def test_language_model_keeps_rare_contexts(spark):
    """A word seen twice is known by its own contexts, however much other text there is."""
    model = ppm.learn(documents(spark, ["zyxwvut", "zyxwvut"] + ["the same few words again and again " * 3000] * 10))
    row = ppm.score(documents(spark, ["zyxwvut"]), model).first()
    assert row.score > -8


def test_language_model_baseline_and_distributions(spark):
    texts = corpus(4)
    docs = documents(spark, texts)
    model = ppm.learn(docs.where("doc_id % 3 > 0"))
    contexts = [r.context for r in model.grams.select(F.shiftright("gram", 8).alias("context")).distinct().limit(300).collect()] + [0]
    grams = spark.createDataFrame([(c << 8 | b,) for c in contexts for b in range(256)], "gram long")
    sums = ppm.gram_costs(model.grams, model.short, grams).groupBy(F.shiftright("gram", 8)).agg(F.sum(F.pow(F.lit(10.0), "log10"))).collect()
    assert len(sums) == len(set(contexts)) and np.allclose([r[1] for r in sums], 1, atol=1e-4)

    tokens = lambda t: (t or "").encode().lower().split() + [b""]
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in tokens(t))
    total = sum(counts.values())
    model.common = {w: c for w, c in model.common.items() if w in (b"the", b"")}  # others go by the join
    for row in ppm.score(docs, model).collect():
        words = tokens(texts[row.doc_id])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert ppm.learn(docs.limit(0)) is None


def test_language_model_prefers_its_own_language(spark):
    rng = random.Random(6)
    model = ppm.learn(documents(spark, [prose(rng, 60) for _ in range(80)]))
    fresh = prose(rng, 60)
    shuffled = "".join(rng.sample(fresh, len(fresh)))
    scores = {r.doc_id: r.score for r in ppm.score(documents(spark, [fresh, shuffled]), model).collect()}
    assert scores[0] > 0.6 * scores[1]


def test_toxicity_on_texts_held_out(spark):
    """Insults here are made-up words; two of them are toxic only in their company."""
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(10, 60)) + rng.choice(["", " blarg"]) * (i % 2) for i in range(600)]
    labels = [int("blarg" in t) for t in texts]
    docs = documents(spark, [*texts, None, ""])
    marked = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 5] + [(None, 1), (600, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, marked)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(F.col("text"), model)).collect()}
    assert all((scores[i] >= 0.5) == bool(labels[i]) for i in range(0, 600, 5))
    assert scores[600] == scores[601] < 0.5
    untaught = toxicity.train(docs, marked.limit(0))
    assert docs.where(toxicity.score(F.col("text"), untaught) < 0.5).count() == len(texts) + 2


def test_interactions_are_learned():
    """Two terms that mark a text only together."""
    rng = np.random.default_rng(8)
    rows = [sorted({1, 2} if kind == 0 else {kind} if kind < 3 else set()) + [int(x) for x in rng.integers(10, 30, 3)]
            for kind in rng.integers(0, 4, 800)]
    labels = np.array([int(1 in r and 2 in r) for r in rows])
    slots, offsets = toxicity._ragged(rows)
    scores = toxicity.FactorizationMachine.fit(slots, offsets, labels, passes=60).scores(slots, offsets)
    assert ((scores >= 0.5) == labels).mean() > 0.97


def test_pipeline_keeps_clean_documents(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf0001)
        assert 0.6 * docs.count() < after.count() <= docs.count(), name
        assert name == "token ids" or after.columns == docs.columns
        docs = after


def test_language_model_without_training_text(spark, tmp_path):
    schema = "doc_id long, text string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert ppm.score_documents(spark, f"{tmp_path}/none").collect() == []
    held_out = [i for i in range(60) if crc32(str(i).encode()) % 10 == 0]
    spark.createDataFrame([(i, "two words") for i in held_out], schema).write.parquet(f"{tmp_path}/held/documents.parquet")
    rows = ppm.score_documents(spark, f"{tmp_path}/held").collect()
    assert {tuple(r)[1:6] for r in rows} == {(True, 3, 0, 0, 0.0)} and len(rows) == len(held_out)
    assert rows[0].score == pytest.approx(-10 * math.log10(256))
