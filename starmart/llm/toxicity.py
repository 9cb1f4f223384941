"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed to slots.  The model
gives every slot a weight and a short vector.  The inner product of two vectors
weighs their terms' meeting in one text, so that an insult next to a mention of
a group can count for more than both apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import read_source

SLOTS = 1 << 18
FACTORS = 4
MAX_TRAINING_ROWS = 12_000
_WORD = re.compile(r"\w+")
_STEMS = (4, 5)
_TABLE_SIZE = 300_000


class TermHasher(dict):
    """Slots of each word seen so far: the word itself and its first letters."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        terms = {word, *(f"{word[:n]}*" for n in _STEMS if len(word) >= n)}
        self[word] = slots = tuple(zlib.crc32(t.encode()) % SLOTS for t in terms)
        return slots

    def slots(self, text: str) -> list[int]:
        if len(self) > _TABLE_SIZE:
            self.clear()
        return list({slot for word in set(_WORD.findall(text.lower())) for slot in self[word]})


def _ragged(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Values and row offsets."""
    offsets = np.cumsum([0, *map(len, lists)])
    return np.fromiter((x for row in lists for x in row), np.int32, offsets[-1]), offsets


def term_slots(text: Column) -> Column:
    """Distinct slots of a text's terms; none for null and empty texts."""

    @F.arrow_udf("array<int>")
    def slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = TermHasher()
        for batch in batches:
            values, offsets = _ragged([hasher.slots(t.as_py() or "") for t in batch])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return slots(text)


@dataclass
class FactorizationMachine:
    """Logistic model with weights and pairwise interactions; ``bias`` holds for texts without terms too."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def _sums(self, slots: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each row before the logistic function, and the sum of its vectors.

        Interactions are divided by the number of terms, or those of a long
        text would drown its single words.
        """
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        n = len(offsets) - 1
        vectors = self.vectors[slots]
        total = np.column_stack([np.bincount(rows, v, n) for v in vectors.T])
        alone = np.bincount(rows, (vectors**2).sum(axis=1), n)
        pairs = ((total**2).sum(axis=1) - alone) / 2 / np.maximum(np.diff(offsets), 1)
        return self.bias + np.bincount(rows, self.weights[slots], n) + pairs, total

    def scores(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(slots, offsets)[0], -30, 30)))

    @classmethod
    def fit(
        cls, slots: np.ndarray, offsets: np.ndarray, labels: np.ndarray, passes: int = 10, rate: float = 0.3,
        batch: int = 50, min_rows: int = 5, seed: int = 7,
    ) -> FactorizationMachine:
        """Gradient descent over small batches.

        A term learns the faster the more unevenly it falls on the two classes,
        measured by its log odds.  Terms of fewer than ``min_rows`` rows keep
        weight zero: they would only learn those rows by heart.
        """
        random = np.random.default_rng(seed)
        toxic = np.repeat(labels, np.diff(offsets))
        rows_with, toxic_with = np.bincount(slots, minlength=SLOTS), np.bincount(slots, toxic, SLOTS)
        n, n_toxic = len(labels), labels.sum()
        odds = np.log((toxic_with + 1) / (n_toxic + 2)) - np.log((rows_with - toxic_with + 1) / (n - n_toxic + 2))
        speed = np.where(rows_with >= min_rows, odds**2, 0)
        model = cls(
            float(np.log((n_toxic + 1) / (n - n_toxic + 2))),
            np.zeros(SLOTS),
            random.normal(0, 0.05, (SLOTS, FACTORS)) * (speed > 0)[:, None],
        )
        for _ in range(passes):
            order = random.permutation(n)
            for at in range(0, n, batch):
                rows = order[at : at + batch]
                lengths = offsets[rows + 1] - offsets[rows]
                ends = np.concatenate([[0], np.cumsum(lengths)])
                own = slots[np.repeat(offsets[rows] - ends[:-1], lengths) + np.arange(ends[-1])]
                raw, total = model._sums(own, ends)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
                each, step = np.repeat(error, lengths), rate * speed[own]
                pull = (each / np.repeat(lengths, lengths))[:, None] * (np.repeat(total, lengths, axis=0) - model.vectors[own])
                np.subtract.at(model.weights, own, step * each)
                np.subtract.at(model.vectors, own, step[:, None] * pull)
                model.bias -= rate * float(error.sum())
        return model


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> FactorizationMachine:
    """Fit a model to at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows with a null id, label or text aren't learned from.  Without any row
    the model scores everything one third.
    """
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_rows)
    )
    # At most max_rows narrow rows, so every executor can hold them.
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    rows = (
        texts.join(F.broadcast(chosen), "_id")
        .select("_id", "_label", term_slots(F.col("_text")).alias("_slots"))
        .toArrow()
        .sort_by([("_id", "ascending"), ("_label", "ascending")])
    )
    slots = rows["_slots"].combine_chunks()
    return FactorizationMachine.fit(
        slots.flatten().to_numpy(), np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy())]).astype(int),
        rows["_label"].to_numpy(),
    )


def score(text: Column, model: FactorizationMachine) -> Column:
    """Probability from 0 to 1 that a text is toxic; null counts as empty."""
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)  # of fixed size, whatever the data

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = TermHasher()
        for batch in batches:
            found = [
                shared.value.scores(*_ragged([hasher.slots(t.as_py() or "") for t in batch[at : at + 500]]))
                for at in range(0, len(batch), 500)
            ]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return scores(text)


def held_out() -> Column:
    """Whether a document belongs to the fifth that training leaves out for tests."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_on_training_fold(spark, source_dir: str) -> FactorizationMachine:
    """A model of the labelled documents outside the fold that is held out for tests."""
    labels = read_source(spark, source_dir, "labels").where(~held_out())
    return train(read_source(spark, source_dir, "documents"), labels)


def score_documents(spark, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    model = fit_on_training_fold(spark, source_dir)
    scored = read_source(spark, source_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
