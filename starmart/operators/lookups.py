"""Dimension key lookups: left equi-joins that never change the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_expr(c: str | Column, nulls_match: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit("")) if nulls_match else col


def lookup_key(
    rows: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str | Column, str | Column]],
    key: str,
    nulls_match: bool = False,
    unique: bool = False,
    require_any: bool = False,
) -> DataFrame:
    """Attach ``dim[key]`` to ``rows`` by equality of the ``on`` column pairs.

    ``nulls_match`` reads null as '' on both sides (so null matches null and
    the empty string); otherwise a null never matches.  Unless the caller
    knows the dimension is unique on the join columns, duplicates are reduced
    to their smallest key first so that the join cannot multiply rows.
    ``require_any`` leaves rows whose join columns are all null without a key.
    The join is an equi-join on computed columns, so Spark may broadcast a
    small dimension (adaptive execution measures it) or shuffle both sides,
    with skewed keys split by the adaptive skew-join rule.
    """
    names = [f"_lk{i}" for i in range(len(on))]
    left = rows.withColumns(
        {n: _key_expr(r, nulls_match) for n, (r, _) in zip(names, on, strict=True)}
    )
    right = dim.select(
        *[_key_expr(d, nulls_match).alias(n) for n, (_, d) in zip(names, on, strict=True)],
        F.col(key).alias("_lk_key"),
    )
    if not nulls_match:
        right = right.dropna(subset=names)
    if not unique:
        right = right.groupBy(*names).agg(F.min("_lk_key").alias("_lk_key"))
        # Adaptive execution splits a busy key only if both sides are shuffled for the join itself,
        # which grouping by the same columns would spare the dimension.
        left, right = (side.withColumn("_lk", F.struct(*names)).drop(*names) for side in (left, right))
        names = ["_lk"]
    joined = left.join(right, names, "left")
    value = F.col("_lk_key")
    if require_any:
        present = None
        for r, _ in on:
            test = (F.col(r) if isinstance(r, str) else r).isNotNull()
            present = test if present is None else (present | test)
        value = F.when(present, value)
    existing = [c for c in rows.columns if c != key]
    return joined.select(*existing, value.alias(key))
