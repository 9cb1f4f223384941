"""SentencePiece encoding and decoding by a table of distinct marked words.

When no piece of a vocabulary has a word marker after another character, a
text can be segmented marked word by marked word.  Each distinct one is
segmented once, and the ids are joined back in text order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import read_source

_MARKER = "▁"
_WORDS = re.compile(" [ ]*[^ ]*")
_TABLE_SIZE = 300_000  # distinct words that a task remembers before it starts afresh


class WordPieces:
    """The ids of each marked word seen so far, as bytes of int32, by the word without its first marker.

    Works for models that put a marker before the text, keep all white space
    and leave characters as they are, which ``for_model`` checks.
    """

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self.table: dict[str, bytes] = {}

    @classmethod
    def for_model(cls, model: bytes) -> WordPieces:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
        sample = " Ａ  é\t"
        if any(re.search(f"[^{_MARKER}]{_MARKER}", p) for p in pieces) or processor.decode(processor.encode(sample)) != sample:
            raise ValueError("this vocabulary can't be segmented word by word")
        return cls(processor)

    def _learn(self, words: list[str]) -> None:
        """Segment the words that are new, all in one call."""
        if len(self.table) > _TABLE_SIZE:
            self.table.clear()
        if new := list(set(words).difference(self.table)):
            for word, ids in zip(new, self.processor.encode(new, num_threads=1)):
                self.table[word] = np.array(ids, np.int32).tobytes()
            # The library puts no marker before an empty text, but one stands here.
            self.table[""] = np.array([self.processor.piece_to_id(_MARKER)], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        text = text.replace(_MARKER, " ")
        if text[0] != " " and text[-1] != " " and "  " not in text:
            words = text.split(" ")
        else:
            words = [word[1:] for word in _WORDS.findall(" " + text)]
        self._learn(words)
        return b"".join(map(self.table.__getitem__, words))


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: Column, model_path: str | None = None, end_id: bool = True) -> Column:
    """Piece ids of a text as ``array<int>``, followed by the end id if asked for; null counts as empty.

    The model goes to the executors as bytes, so they need no file.
    """
    model = Path(model_path or default_model()).read_bytes()

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordPieces.for_model(model)
        end = np.array([words.processor.eos_id()] * end_id, np.int32).tobytes()
        for batch in batches:
            encoded = [words.encode(text.as_py() or "") + end for text in batch]
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            yield pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32))
            )

    return ids(text)


def decode_arrays(processor: sentencepiece.SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    """The text of each array of piece ids.

    The library reads the ids from Arrow's memory: a Python object for each id would take far longer than decoding.
    """
    return pa.array([processor.decode(x.values.to_numpy() if x.is_valid else []) for x in ids], pa.string())


def decode(ids: Column, model_path: str | None = None) -> Column:
    """The text that an array of piece ids stands for; null counts as no ids."""
    model = Path(model_path or default_model()).read_bytes()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield decode_arrays(processor, batch)

    return text(ids)


def encode_documents(spark, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = read_source(spark, source_dir, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
