"""Language-model scores by prediction by partial matching over bytes, beside a word-count baseline.

A byte is coded in the longest context, of up to five bytes before it, that
training texts hold.  If it never followed there, the model escapes to the next
shorter one, where the bytes that the longer one offered are excluded.  What a
byte costs depends on it and the five bytes before it alone, so costs are
worked out once for each distinct gram of six bytes.  All contexts are kept, as
rows: grams that share their latest three bytes of context are solved together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.sources.tables import read_source

ORDER = 5
GRAM_SHARE = 2e-7  # the cost of a gram of at least this share of the bytes is looked up in memory: at most five million are
WORD_SHARE = 1e-6  # a word of at least this share of the tokens is looked up in memory: at most a million are
_END = 0xFF  # no byte of UTF-8: ends a text and stands before its start
_PAD = bytes([_END]) * ORDER
_BATCH = 4 << 20  # bytes handled at a time
_SHORT = 2  # contexts up to this length are few, whatever the text, and every task has them
_GROUP_BITS = 8 * (ORDER - _SHORT)  # a gram without these has the latest bytes of its context, one more than a short one
_SOLVED = 1 << 20  # grams solved at a time, unless one group has more
_WORDS_HELD = 1_000_000


def _tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or b"").lower().split()


def _streams(texts: Iterator[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte streams of many texts, each after padding and with an end, and where each text begins."""
    parts, starts, size = [], [], 0
    for words in texts:
        starts.append(size + ORDER)
        parts += (_PAD, b" ".join(words), _PAD[:1])
        size += ORDER + len(parts[-2]) + 1
        if size > _BATCH:
            yield np.frombuffer(b"".join(parts), np.uint8), np.array(starts)
            parts, starts, size = [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(starts)


def _coded(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of the stream that are part of a text or its end."""
    coded = np.ones(len(stream), bool)
    for back in range(1, ORDER + 1):
        coded[starts - back] = False
    return np.flatnonzero(coded)


def _grams(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each coded byte after its context as a number.  The latest byte of a context comes first."""
    at = _coded(stream, starts)
    gram = np.zeros(len(at), np.int64)
    for back in range(1, ORDER + 1):
        gram = gram << 8 | stream[at - back]
    return gram << 8 | stream[at]


def _merged(grams: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([g for g, _ in grams]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in grams])).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (the empty word stands for ends) and of grams in a partition's texts."""
    words: Counter[bytes] = Counter()
    grams: list[tuple[np.ndarray, np.ndarray]] = []

    def split(texts: pa.Array) -> Iterator[list[bytes]]:
        for text in texts:
            found = _tokens(text.as_py())
            words.update(found)
            words[b""] += 1
            yield found

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch(
            {"word": pa.array(words.keys(), pa.binary()), "gram": pa.nulls(len(words), pa.int64()), "n": pa.array(words.values(), pa.int64())}
        )
        words.clear()
        return batch

    for batch in batches:
        for stream, starts in _streams(split(batch.column(0))):
            grams.append(np.unique(_grams(stream, starts), return_counts=True))
            if len(grams) > 8:
                grams = [_merged(grams)]
        if len(words) > _WORDS_HELD:
            yield flush()
    yield flush()
    if grams:
        keys, n = _merged(grams)
        yield pa.record_batch({"word": pa.nulls(len(keys), pa.binary()), "gram": pa.array(keys), "n": pa.array(n)})


def _cut(grams: np.ndarray, longer: int) -> np.ndarray:
    """Grams whose contexts lack their ``longer`` earliest bytes."""
    return grams >> 8 * (longer + 1) << 8 | grams & 255


@dataclass
class Contexts:
    """Contexts of one length, sorted, and the bytes that follow them.

    ``rest`` and ``others`` count the bytes, all and distinct, that follow the
    next shorter context but never this one.  A last entry that nothing equals
    ends each sorted array.
    """

    grams: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    rest: np.ndarray
    others: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, n: np.ndarray, shorter: Contexts | None) -> Contexts:
        end = np.iinfo(np.int64).max
        grams, place = np.unique(np.append(grams, end), return_inverse=True)
        n = np.bincount(place, np.append(n, 0))
        contexts, place = np.unique(grams >> 8, return_inverse=True)
        total, distinct = np.bincount(place, n), np.bincount(place)
        rest, others = np.zeros(len(contexts)), np.zeros(len(contexts))
        if shorter:
            above = np.searchsorted(shorter.contexts, contexts[:-1] >> 8)
            rest[:-1] = shorter.total[above] - np.bincount(place[:-1], shorter.count(_cut(grams[:-1], 1)), len(contexts) - 1)
            others[:-1] = shorter.distinct[above] - distinct[:-1]
        return cls(grams, n, contexts, total, distinct, rest, others)

    def count(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.grams, grams)
        return np.where(self.grams[at] == grams, self.n[at], 0)


def _lengthen(levels: list[Contexts], grams: np.ndarray, n: np.ndarray, order: int) -> list[Contexts]:
    """``levels`` and those up to ``order``, from grams with contexts of that length."""
    levels = [*levels]
    for k in range(len(levels), order + 1):
        levels.append(Contexts.build(_cut(grams, order - k), n, levels[-1] if levels else None))
    return levels


def _log10(levels: list[Contexts], grams: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each gram."""
    shorter = chance = None
    for k, level in enumerate(levels):
        own = _cut(grams, ORDER - k)
        at = np.searchsorted(level.contexts, own >> 8)
        n, total, distinct, rest, others = level.count(own), level.total[at], level.distinct[at], level.rest[at], level.others[at]
        if k == 0:
            after = np.full(len(grams), 1 / max(257 - len(level.grams), 1))  # bytes never seen share what is left
        else:
            # Where the shorter context has nothing new, it is escaped at no cost.
            whole = np.maximum(rest + others, 1)
            after = np.where(shorter > 0, shorter / whole, np.where(others > 0, others / whole, 1) * after)
        coded = np.where(n > 0, n, distinct * after) / (total + distinct)
        chance = coded if k == 0 else np.where(level.contexts[at] == own >> 8, coded, chance)
        shorter = n
    return np.log10(chance)


def gram_costs(counts: DataFrame, short: list[Contexts], wanted: DataFrame) -> DataFrame:
    """``gram`` and ``log10`` for the distinct grams of ``wanted``, by a model of the grams ``counts``."""
    shared = counts.sparkSession.sparkContext.broadcast(short)

    def solve(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        gram, n = rows["gram"].to_numpy(), rows["n"].to_numpy()
        asked = gram[n == 0]
        known = n > 0
        costs = _log10(_lengthen(shared.value, gram[known], n[known], ORDER), asked)
        return pa.record_batch({"gram": pa.array(asked), "log10": pa.array(costs)})

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            groups = batch["gram"].to_numpy() >> _GROUP_BITS
            border = int(np.searchsorted(groups, groups[-1]))  # the last group may go on in the next batch
            if border and size + border >= _SOLVED:
                yield solve([*held, batch.slice(0, border)])
                held, size, batch = [], 0, batch.slice(border)
            held.append(batch)
            size += len(batch)
        if held:
            yield solve(held)

    rows = counts.select("gram", "n").unionAll(wanted.select("gram", F.lit(0).cast("long").alias("n")))
    return rows.repartition(F.shiftright("gram", _GROUP_BITS)).sortWithinPartitions("gram").mapInArrow(solved, "gram long, log10 double")


@dataclass
class LanguageModel:
    """``counts`` has every counted word and ``grams`` every gram, with their numbers ``n``; the rest is of bounded size.

    ``common`` and ``common_grams`` only save joins: scores don't depend on what they hold.
    """

    grams: DataFrame
    short: list[Contexts]
    common_grams: tuple[np.ndarray, np.ndarray]
    counts: DataFrame
    common: dict[bytes, float]
    tokens: int
    distinct: int

    def log10(self, count: Column) -> Column:
        return F.log10((count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))


def learn(docs: DataFrame, text_column: str = "text") -> LanguageModel | None:
    """A model of all texts of ``docs``, null ones as empty; none without rows."""
    counted = stored(
        docs.select(F.col(text_column).cast("binary"))
        .mapInArrow(_count, "word binary, gram long, n long")
        .groupBy("word", "gram")
        .agg(F.sum("n").alias("n")),
        "counts",
    )
    words = counted.where("word IS NOT NULL").select("word", "n")
    tokens, distinct = words.agg(F.sum("n"), F.count("*")).first()
    if not tokens:
        return None
    grams = counted.where("gram IS NOT NULL").select("gram", "n")
    cut = F.shiftleft(F.shiftright("gram", 8 * (ORDER - _SHORT + 1)), 8).bitwiseOR(F.col("gram").bitwiseAND(255))
    rows = grams.groupBy(cut.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    short = _lengthen([], rows["gram"].to_numpy(), rows["n"].to_numpy(), _SHORT)
    costs = gram_costs(grams, short, grams.where(F.col("n") >= GRAM_SHARE * float(short[0].total[0]))).toArrow().sort_by("gram")
    model = LanguageModel(grams, short, (costs["gram"].to_numpy(), costs["log10"].to_numpy()), words, {}, tokens, distinct)
    common = words.where(F.col("n") >= WORD_SHARE * tokens).select("word", model.log10(F.col("n")).alias("log10")).toArrow()
    model.common = dict(zip(common["word"].to_pylist(), common["log10"].to_pylist()))
    return model


_SCORED = "struct<n_tokens: long, n_common: long, common: double, score: double, rare: array<binary>, grams: array<long>>"


def _score_texts(text: Column, model: LanguageModel, spark) -> Column:
    """The common grams' part of the score, the common words' part of the baseline, and the other grams and words."""
    keys, costs = model.common_grams
    shared = spark.sparkContext.broadcast((np.append(keys, -1), np.append(costs, 0.0), model.common))

    @F.arrow_udf(_SCORED)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys, costs, common = shared.value
        for batch in batches:
            lengths, sums, rare = [], [], []
            scores, sizes, grams = [np.empty(0)], [np.zeros(1, np.int64)], [np.empty(0, np.int64)]

            def split(texts: pa.Array) -> Iterator[list[bytes]]:
                for text in texts:
                    found = _tokens(text.as_py())
                    costs = [*map(common.get, found), common.get(b"")]
                    others = [w for w, c in zip([*found, b""], costs) if c is None]
                    rare.append(others)
                    lengths.append(len(costs))
                    sums.append(sum(filter(None, costs)))
                    yield found

            for stream, starts in _streams(split(batch)):
                found = _grams(stream, starts)
                at = np.searchsorted(keys[:-1], found)
                other = keys[at] != found
                firsts = starts - ORDER * np.arange(1, len(starts) + 1)
                scores.append(np.add.reduceat(np.where(other, 0, costs[at]), firsts))
                sizes.append(np.add.reduceat(other, firsts, dtype=np.int64))
                grams.append(found[other])
            others = np.array([len(r) for r in rare], np.int64)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(lengths, pa.int64()), pa.array(np.array(lengths, np.int64) - others), pa.array(sums, pa.float64()),
                    pa.array(np.concatenate(scores)), pa.array(rare, pa.list_(pa.binary())),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(grams))),
                ],
                ["n_tokens", "n_common", "common", "score", "rare", "grams"],
            )

    return scored(text.cast("binary"))


def score(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text's words, joined by single
    spaces, and its end.  ``base_score`` adds up smoothed log10 shares of the
    words and the end among the training tokens.  Common words and grams are
    looked up in memory, all others by joins.  Null texts count as empty; columns of these
    names are replaced.
    """
    added = ("n_tokens", "n_known", "base_score", "score")
    others = [F.col(c) for c in docs.columns if c not in (*added, text_column)]
    scored = stored(
        docs.select(F.struct(*others).alias("_row"), _score_texts(F.col(text_column), model, docs.sparkSession).alias("_s"))
        .select("_row", "_s.*", F.monotonically_increasing_id().alias("_at")),
        "scored",
    )
    rare = (
        scored.select("_at", F.explode("rare").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy(F.col("_at").alias("_rare_at"))
        .agg(F.count("n").alias("_known"), F.sum(model.log10(F.coalesce("n", F.lit(0)))).alias("_sum"))
    )
    grams = scored.select("_at", F.explode("grams").alias("gram"))
    costs = gram_costs(model.grams, model.short, grams.select("gram").distinct())
    escaped = grams.join(costs, "gram").groupBy(F.col("_at").alias("_gram_at")).agg(F.sum("log10").alias("_cost"))
    scored = scored.drop("rare", "grams").join(rare, F.col("_at") == F.col("_rare_at"), "left")
    return scored.join(escaped, F.col("_at") == F.col("_gram_at"), "left").select(
        "_row.*",
        "n_tokens",
        (F.col("n_common") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("common") + F.coalesce("_sum", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_cost", F.lit(0.0))).alias("score"),
    )


def score_documents(spark, source_dir: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them.

    Where all documents are held out, every byte and end of a word counts as
    equally likely.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = read_source(spark, source_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = learn(docs.where(~F.col("held_out")))
    if model is None:
        words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", -1), "")
        known, letters = F.lit(0).cast("long"), F.octet_length(F.array_join(words, " ")) + 1
        return docs.select(
            "doc_id", "held_out", (F.size(words) + 1).cast("long").alias("n_tokens"), known.alias("n_known"), known.alias("train_tokens"),
            F.lit(0.0).alias("base_score"), (-letters * math.log10(256)).alias("score"),
        )
    return score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
