"""Nearest vectors by inner product, from several shifted Hilbert orderings and a bounded check of the rest.

Vectors are projected to a few dimensions and ordered along Hilbert curves, each
with its own projection and shift.  Near vectors tend to be near on some curve,
so a query is first compared with the windows around its place on every curve.
That gives it a score to beat.  The remaining blocks of the first curve are then
searched, except where a block's centre and radius prove that it holds nothing
better, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir, stored
from starmart.sources.tables import read_source

CURVES, DIMENSIONS, BITS = 4, 6, 8
WINDOW = 256  # vectors in a window; a query sees its own and the two beside it on each curve
BLOCK = 4096  # vectors that one call compares with a group of queries
_QUERIES = 512  # queries multiplied at a time
_MARGIN = 1e-9  # more than the rounding error of a fast product of ordinary vectors, as a share of the lengths
_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on a Hilbert curve of each row of non-negative cell coordinates."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _curve_keys(vector: Column, size: int) -> Column:
    """Keys of a vector's direction on each curve."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        random = np.random.default_rng(11)
        curves = [(random.normal(size=(size, DIMENSIONS)), random.uniform(0, 0.5, DIMENSIONS)) for _ in range(CURVES)]
        for batch in batches:
            rows = _matrix(batch, size)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            # Projected directions have a spread of about one; four of them fill half the cells.
            cells = [np.clip(((rows @ p + s) / 8 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1) for p, s in curves]
            found = np.column_stack([hilbert_keys(c, BITS) for c in cells])
            yield pa.FixedSizeListArray.from_arrays(pa.array(found.reshape(-1)), CURVES).cast(pa.list_(pa.int64()))

    return keys(vector)


def _ordered(vectors: DataFrame) -> DataFrame:
    """Vectors once for each curve, with their ``rank`` on it from 0."""
    shared_dir(vectors.sparkSession)
    placed = (
        vectors.select("*", F.posexplode("keys").alias("curve", "key")).drop("keys")
        .repartitionByRange("curve", "key", "id")
        .sortWithinPartitions("curve", "key", "id")
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    )
    placed = stored(placed, "curves")
    # One row for each partition and curve.
    sizes = placed.groupBy("curve", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("curve", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(offsets), ["curve", "part"]).select(
        "curve", "id", "vector", "queried", (F.col("row") - F.col("first") + F.col("before")).alias("rank")
    )


def _best(k: int, size: int):
    """Compares the queries of a group with its vectors; returns each one's ``k`` best, or fewer if others beat them."""

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            q, x = _matrix(queries["vector"], size), _matrix(vectors["vector"], size)
            ids, own = vectors["id"].to_numpy(), queries["id"].to_numpy()
            floor = queries["floor"].to_numpy()
            centre = x.mean(axis=0)
            lengths = np.linalg.norm(q, axis=1)
            slack = _MARGIN * lengths * np.linalg.norm(x, axis=1).max()
            reach = q @ centre + lengths * np.linalg.norm(x - centre, axis=1).max()
            open_ = np.flatnonzero(reach + slack >= floor)
            for at in range(0, len(open_), _QUERIES):
                rows = open_[at : at + _QUERIES]
                scores = q[rows] @ x.T
                scores[ids[None, :] == own[rows, None]] = -np.inf
                last = max(0, len(x) - k)
                bar = np.maximum(np.partition(scores, last, axis=1)[:, last], floor[rows]) - slack[rows]
                for i, row, least in zip(rows, scores, bar):
                    near = np.flatnonzero((row >= least) & (row > -np.inf))
                    # Summed row by row, so that equal vectors get equal scores.
                    exact = (x[near] * q[i]).sum(axis=1)
                    order = np.lexsort((ids[near], -exact))[:k]
                    found.append((np.full(len(order), own[i]), ids[near][order], exact[order]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return best


def _compared(queries: DataFrame, vectors: DataFrame, by: list[str], k: int, size: int) -> DataFrame:
    """What ``_best`` finds for each group of ``by``."""
    # New names for the columns: both sides come from one table, which Spark can't tell apart otherwise.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    return queries.groupBy(*by).cogroup(vectors.groupBy(*by)).applyInArrow(_best(k, size), _FOUND)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    vectors: DataFrame, queried: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", exact: bool = True
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each queried row with other rows.

    Ties go to the smaller id.  Rows without an id and vectors that are null,
    zero or hold null or non-finite numbers take no part, nor do vectors of
    another length than most.  With ``exact=False`` only the windows on the
    curves are searched.
    """
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(queried, F.lit(False)).alias("queried"),
    ).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["size"]
    usable = usable.where(F.size("vector") == size)
    ranked = _ordered(usable.withColumn("keys", _curve_keys(F.col("vector"), size)))

    window = F.floor(F.col("rank") / WINDOW)
    around = ranked.where("queried").select(
        "id", "vector", F.lit(float("-inf")).alias("floor"), "curve", F.explode(F.array(window - 1, window, window + 1)).alias("window")
    )
    windows = ranked.select("id", "vector", "curve", window.alias("window"))
    seen = _top(_compared(around, windows, ["curve", "window"], k, size).distinct(), k)
    if not exact:
        return seen.select("query_id", "rank", "vec_id", "score")

    # The score to beat is that of the k-th neighbour so far.
    floors = stored(seen.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor")), "floors")
    first = ranked.where("curve = 0").withColumn("block", F.floor(F.col("rank") / BLOCK))
    queries = first.where("queried").join(floors, F.col("id") == F.col("query_id"), "left")
    n_rows, n_queries = first.agg(F.count("*"), F.count_if("queried")).first()
    groups = -(-n_queries // BLOCK) or 1
    asked = queries.select(
        "id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"),
        F.expr(f"explode(sequence(0L, {(n_rows - 1) // BLOCK}L))").alias("block"),
    )
    held = first.select("id", "vector", "block", F.expr(f"explode(sequence(0L, {groups - 1}L))").alias("group"))
    return _top(_compared(asked, held, ["group", "block"], k, size), k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark, source_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest(read_source(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
