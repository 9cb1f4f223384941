"""SimHash fingerprints of word shingles and near-duplicate groups within a bit distance.

Near fingerprints are found by covering locality-sensitive hashing.  Every bit
position gets a non-zero code of ``distance + 1`` bits, and every non-zero
vector of as many bits gives one table, keyed by the fingerprint bits whose
code has an odd overlap with it.  At most ``distance`` codes always leave some
vector that overlaps each of them evenly, so any pair within the distance
agrees on the whole key of at least one table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import component_roots
from starmart.session import stored
from starmart.sources.tables import read_source

_BITS = 64
_SEED = 42
_SLICE = 1 << 16  # shingles whose bits are counted at a time
_BLOCK = 1000  # about as many fingerprints of one key are compared with each other in one call


def _fingerprint(text: bytes, words_per_shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    k = min(words_per_shingle, len(words))
    starts = [0, *ends[: len(words) - k]]
    digest = xxhash.xxh64_digest
    counts = np.zeros(_BITS, np.int64)
    for at in range(0, len(starts), _SLICE):
        hashes = b"".join(
            [digest(joined[a : b - 1], _SEED) for a, b in zip(starts[at : at + _SLICE], ends[k - 1 + at :])]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(counts * 2 > len(starts))
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = 4) -> Column:
    """64-bit SimHash of a text as a bigint.

    Only A-Z are lower-cased; words are separated by ASCII white space.  Each
    occurrence of a shingle counts.  A text with fewer words is one shingle;
    without words, or null, its fingerprint is zero.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_fingerprint(t.as_py() or b"", words_per_shingle) for t in batch.cast(pa.binary())], pa.int64()
            )

    return simhash(text)


def covering_masks(distance: int) -> list[int]:
    """Key masks, as signed 64-bit numbers, one for each table."""
    vectors = range(1, 2 ** (distance + 1))
    codes = [i % len(vectors) + 1 for i in range(_BITS)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in vectors]
    return [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]


def _forest(values: np.ndarray, distance: int) -> list[dict[str, int]]:
    """Links within ``distance`` that connect whatever such links connect: fewer than there are values."""
    rest, links = values, []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= distance
            links += [{"src": int(x), "dst": int(at)} for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def near_links(values: DataFrame, distance: int) -> DataFrame:
    """``(src, dst)`` links that connect distinct ``value``s within ``distance`` bits.

    A key shared by many fingerprints is cut into blocks.  Fingerprints are
    first compared within their block alone, which joins nearly all of a dense
    group.  Then those that are still outside the main group of their key are
    compared with the whole key, so the work grows with the few that are left
    and not with the pairs of blocks.  Each comparison returns a spanning forest
    instead of all pairs.
    """

    @F.arrow_udf("array<struct<src: bigint, dst: bigint>>")
    def forest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())]))
        for batch in batches:
            yield pa.array([_forest(np.array(x, np.int64), distance) for x in batch.to_pylist()], kind)

    def links(placed: DataFrame, *block: str) -> DataFrame:
        # Spread by block, too: a key alone may hold a large share of all fingerprints.
        groups = placed.repartition("key", *block).groupBy("key", *block).agg(F.collect_set("value").alias("values"))
        return groups.where(F.size("values") > 1).select(F.inline(forest("values"))).distinct()

    def part(n: Column, seed: int) -> Column:
        return F.pmod(F.xxhash64("value", F.lit(seed)), F.ceil(n / _BLOCK)).cast("int")

    # Two keys may get the same hash: whatever meets is compared bit by bit.
    keys = [F.xxhash64(F.lit(i), F.col("value").bitwiseAND(F.lit(mask))) for i, mask in enumerate(covering_masks(distance))]
    keyed = values.select("value", F.explode(F.array(*keys)).alias("key"))
    large = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > _BLOCK), "large-keys")
    placed = keyed.join(large, "key", "left").select("key", "value", part(F.coalesce("n", F.lit(1)), 0).alias("block"))
    near = links(placed, "block")
    if large.isEmpty():
        return near

    roots = component_roots(near)
    members = keyed.join(large.select("key"), "key").join(roots, F.col("value") == F.col("node"), "left")
    members = stored(members.select("key", "value", F.coalesce("root", "value").alias("root")), "members")
    sizes = members.groupBy("key", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main"))
    main = main.select("key", "n", F.col("main.root").alias("main"), (F.col("n") - F.col("main.n")).alias("n_left")).where("n_left > 0")
    members = members.join(main, "key")
    every = lambda n: F.explode(F.sequence(F.lit(0), (F.ceil(n / _BLOCK) - 1).cast("int")))
    whole = members.select("key", "value", part(F.col("n"), 0).alias("block"), every(F.col("n_left")).alias("other"))
    left = members.where("root <> main").select("key", "value", every(F.col("n")).alias("block"), part(F.col("n_left"), 1).alias("other"))
    return roots.select(F.col("node").alias("src"), F.col("root").alias("dst")).unionByName(links(whole.unionByName(left), "block", "other"))


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``(<id>, fingerprint, component_id)`` for each row of ``docs``.

    Rows belong together if a chain of fingerprints, each within ``distance``
    bits of the next, leads from one to the other.  ``component_id`` is the
    smallest id in the group, null only if all its ids are null.  Texts without
    words share fingerprint zero and are linked like any others.
    """
    marked = stored(
        docs.select(F.col(id_column), fingerprint(F.col(text_column), words_per_shingle).alias("fingerprint")),
        "fingerprints",
    )
    values = stored(marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min(id_column).alias("least")), "values")
    roots = component_roots(near_links(values.select("value"), distance))
    rooted = values.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "least", F.coalesce("root", "value").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select(F.col("value").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 4, distance: int = 4
) -> DataFrame:
    """The rows of ``docs`` that carry the smallest id of their near-duplicate group.

    Rows that repeat both that id and its fingerprint are reduced to one.  A
    group whose ids are all null keeps one row for each fingerprint.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, words_per_shingle, distance)
    first = F.col(id_column).eqNullSafe(F.col("component_id"))
    # Ids to drop, and those that don't tell rows apart, which need a closer look.
    unsure = (F.count("*") > 1) | F.col("_id").isNull()
    listed = groups.groupBy(F.col(id_column).alias("_id")).agg(unsure.alias("_unsure"), F.bool_or(~first).alias("_dropped"))
    listed = stored(listed.where("_unsure OR _dropped"), "listed")
    same_id = docs[id_column].eqNullSafe(listed["_id"])
    # The lists are the side held in memory, so documents are moved once and not sorted.
    single = docs.join(listed.select("_id").hint("shuffle_hash"), same_id, "left_anti")
    unsure_ids = listed.where("_unsure").select("_id")
    if unsure_ids.isEmpty():
        return single
    kept = groups.where(first).select(F.col(id_column).alias("_kept"), F.col("fingerprint").alias("_kept_fingerprint"))
    # Packed, so that no column of the documents meets one of the same name.
    again = docs.join(unsure_ids.hint("shuffle_hash"), same_id, "left_semi").select(
        F.struct("*").alias("_row"), F.col(id_column).alias("_id"), fingerprint(F.col(text_column), words_per_shingle).alias("_fingerprint")
    )
    again = again.join(kept, F.col("_id").eqNullSafe(F.col("_kept")) & (F.col("_fingerprint") == F.col("_kept_fingerprint")), "left_semi")
    return single.unionByName(again.dropDuplicates(["_id", "_fingerprint"]).select("_row.*"))


def near_duplicates(spark, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_source(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
