"""Lines that many documents share, kept in one document only.

Lines travel as 128-bit hashes, never as text.  The hashes are range-partitioned
and sorted by hash, document (last one first) and position, so that a task
streams over them: the first document of a hash keeps its lines, later ones lose
theirs.  Ranges also end between two documents of one hash, so a line that a
third of the corpus repeats is spread over many tasks.  What is decided goes back
to the documents as compressed bitmaps of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.sources.tables import read_source


def _line_hashes(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """A row for each line of ``(id, version, text)`` that is long enough once it is stripped."""
    for batch in batches:
        rows, lines, hashes = [], [], []
        for row, text in enumerate(batch.column("text").cast(pa.large_binary())):
            for line, content in enumerate((text.as_py() or b"").split(b"\n")):
                key = content.strip().lower()  # of bytes: ASCII white space and A-Z alone
                if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                    rows.append(row)
                    lines.append(line)
                    hashes.append(xxhash.xxh3_128_digest(key))
        high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T.copy()
        at = pa.array(rows, pa.int64())
        columns = [pa.array(high), pa.array(low), batch.column("id").take(at), batch.column("version").take(at), pa.array(lines, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["high", "low", "id", "version", "line"])


def _begins(column: pa.ChunkedArray) -> np.ndarray:
    """Where a value differs from the one before it; two nulls are equal."""
    new, old = column[1:], column[:-1]
    differs = pc.if_else(pc.or_(pc.is_null(new), pc.is_null(old)), pc.xor(pc.is_null(new), pc.is_null(old)), pc.not_equal(new, old))
    return np.append(True, differs.to_numpy()) if len(column) else np.array([], bool)


def _repeats(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop from one range of sorted hashes.

    The range's first and last hash may go on in its neighbours.  Their open
    lines come with the hash, and ``opens`` is 1 where another document begins.
    What is carried from one batch to the next is less than ``min_documents``
    documents' lines of one hash.
    """

    def out(rows: pa.Table, opens: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        none = pa.nulls(len(rows), pa.int64())
        lines = pc.if_else(rows["told"], pa.scalar(None, pa.int32()), rows["line"])
        border = [none] * 3 if opens is None else [rows["high"], rows["low"], pa.array(opens.astype(np.int64))]
        columns = dict(zip(("id", "version", "line", "high", "low", "opens"), (rows["id"], rows["version"], lines, *border)))
        yield from pa.table(columns).to_batches()

    carried = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]).append_column("told", pa.array(np.zeros(batch.num_rows, bool)))
        rows = rows if carried is None else pa.concat_tables([carried, rows])
        high, low, told = (rows[c].to_numpy() for c in ("high", "low", "told"))
        first = first or (high[0], low[0])
        begins = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        opens = begins | _begins(rows["id"])
        starts, run, documents = np.flatnonzero(begins), np.cumsum(begins) - 1, np.cumsum(opens)
        rank = documents - documents[starts][run] + 1  # of the document among those with the hash
        known = rank[np.append(starts[1:], len(rank)) - 1][run]  # documents with the hash so far
        border = (high == first[0]) & (low == first[1])
        yield from out(rows.filter(pa.array(~told & ~border & (rank > 1) & (known >= min_documents))))
        if (unsure := ~told & border).any():
            yield from out(rows.filter(pa.array(unsure)), opens[unsure])

        last = np.arange(starts[-1], len(rank))
        if border[-1]:
            keep, settled = last[-1:], np.array([True])
        elif known[-1] >= min_documents:
            keep = np.append(last[opens[last] & (rank[last] < min_documents)], last[-1])
            settled = np.ones(len(keep), bool)
        else:
            keep = last[opens[last] | (rank[last] > 1)]
            settled = told[keep] | (rank[keep] == 1)
        carried = rows.take(pa.array(keep)).set_column(rows.column_names.index("told"), "told", pa.array(settled))
    if carried is not None and (high[-1], low[-1]) != first:
        yield from out(carried, _begins(carried["id"]))


def _bitmap(dropped: Column) -> Column:
    """Compressed bits, one for each line up to the last dropped one at least: 1 to keep it."""

    @F.arrow_udf("binary")
    def bits(batch: pa.Array) -> pa.Array:
        maps = []
        for lines in batch:
            keep = np.ones((max(lines.as_py()) // 8 + 1) * 8, bool)
            keep[lines.as_py()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(maps, pa.binary())

    return bits(dropped)


def keep_bitmaps(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """``(id, version, n_dropped, keep)`` for each document that loses lines.

    Lines are equal if they are so without ASCII white space at their ends and
    with A-Z in lower case.  Those of at least ``min_chars`` characters, found in
    at least ``min_documents`` documents, stay only in the one with the greatest
    id.  ``keep`` has bits for the lines up to the last one dropped; lines without
    a bit stay.  Rows with equal ids are one document to this rule, and a null id is
    smaller than any other; ``version``, a hash of the text, tells their bitmaps
    apart.  Null and empty texts lose nothing.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    lines = texts.mapInArrow(lambda b: _line_hashes(b, min_chars), f"high bigint, low bigint, id {kind}, version bigint, line int")
    # Stored, since the ranges are chosen from a first pass over all hashes.
    ranges = stored(lines, "line-hashes").repartitionByRange("high", "low", F.desc_nulls_last("id"))
    found = stored(
        ranges.sortWithinPartitions("high", "low", F.desc_nulls_last("id"), "line").mapInArrow(
            lambda b: _repeats(b, min_documents), f"id {kind}, version bigint, line int, high bigint, low bigint, opens bigint"
        ),
        "repeated-lines",
    )
    # Two hashes for each range at most.
    borders = found.where("opens IS NOT NULL").groupBy("high", "low").agg(F.sum("opens").alias("documents"), F.max("id").alias("largest"))
    borders = borders.where(F.col("documents") >= min_documents)
    unsure = found.where("opens IS NOT NULL AND line IS NOT NULL").join(F.broadcast(borders), ["high", "low"])
    dropped = found.where("opens IS NULL").unionByName(unsure.where("NOT id <=> largest").select(found.columns))
    return (
        dropped.groupBy("id", "version")
        .agg(F.collect_set("line").alias("lines"))
        .select("id", "version", F.size("lines").cast("long").alias("n_dropped"), _bitmap(F.col("lines")).alias("keep"))
    )


def keep_lines(text: Column, keep: Column) -> Column:
    """The text's lines that its bitmap keeps; the whole text where that is null."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, maps: pa.Array) -> pa.Array:
        out = []
        for text, bits in zip(texts, maps):
            if not bits.is_valid:
                out.append(None)
                continue
            lines = text.as_py().split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bits.as_py()), np.uint8))
            out.append("\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i]))
        return pa.array(out, pa.string())

    return F.coalesce(kept(F.when(keep.isNotNull(), text), keep), text)


def _with_bitmaps(docs: DataFrame, id_column: str, text_column: str, **limits: int) -> DataFrame:
    """``(row, text, n_dropped, keep)``: each document, packed so that no name clashes, with its bitmap.

    The bitmaps are the side held in memory, so texts are moved once and not sorted.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    maps = keep_bitmaps(docs, id_column, text_column, **limits).hint("shuffle_hash")
    return packed.join(maps, packed["doc"].eqNullSafe(maps["id"]) & (F.xxhash64("text") == maps["version"]), "left")


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops; null texts stay null."""
    mapped = _with_bitmaps(docs, id_column, text_column, min_chars=min_chars, min_documents=min_documents)
    text = keep_lines(F.col("text"), F.col("keep"))
    return mapped.select(F.col("row").withField(f"`{text_column}`", text).alias("row")).select("row.*")


def count_documents(spark, source_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of what is kept."""
    mapped = _with_bitmaps(read_source(spark, source_dir, "documents"), "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return mapped.select(
        F.col("doc").alias("doc_id"),
        F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2(keep_lines(text, F.col("keep")), 256).alias("kept_sha256"),
    )
