"""Keyed upserts without a row-level table format.

A merge is a left outer join of the target with a source that is unique on
the key (matched target rows take every source value, the others stay) plus
the source rows whose key the target lacks.  Target rows with a null key part
can never match, so they bypass the joins instead of piling up in the one
shuffle partition that null keys hash to.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import ORDER_KEY


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else (cond | F.col(k).isNull())
    return cond


def _all_set(keys: Sequence[str]) -> Column:
    """No key part is null, in the form in which joins ask for it, so that Spark sees such filters as equal."""
    return reduce(and_, [F.col(k).isNotNull() for k in keys])


def key_problems(rows: DataFrame, keys: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Keys that would make a merge ambiguous: null parts or repeats.

    One row per offending key group (nulls group together): the key, reason
    ``null_key`` or ``duplicate_key``, the group size and the number of
    distinct full rows in it.  Rows are first counted per distinct full row,
    which Spark pre-aggregates before the shuffle, so a hot key stays cheap.
    """
    keys = list(keys)
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    reason = F.when(_any_null(keys), F.lit("null_key")).when(
        F.col("n_rows") > 1, F.lit("duplicate_key")
    )
    return (
        per_key.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*keys, "reason", "n_rows", "n_distinct")
    )


class InvalidMergeSource(ValueError):
    """The merge source has null or repeated keys."""


def require_valid_keys(rows: DataFrame, keys: Sequence[str] = ORDER_KEY) -> None:
    """Raise before any write when the source has null or repeated keys."""
    bad = key_problems(rows.select(*keys), keys).limit(5).collect()
    if bad:
        raise InvalidMergeSource(f"merge source keys are not unique and non-null: {bad}")


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str] = ORDER_KEY,
    order_by: Sequence[str] = ("batch_id", "file_name", "row_in_file"),
    keep_order_columns: bool = False,
) -> DataFrame:
    """Drop rows with a null key part and keep the greatest row per key.

    The winner is the maximum of a struct led by the ordering columns, an
    aggregate Spark combines map-side, so even a key carrying a third of the
    rows is reduced inside each task before the shuffle.
    """
    keys = list(keys)
    order_by = list(order_by)
    payload = [c for c in rows.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*[F.col(c) for c in order_by + payload])).alias("_win")
    best = rows.where(_all_set(keys)).groupBy(*keys).agg(packed)
    kept = order_by + payload if keep_order_columns else payload
    out = best.select(*keys, *[F.col(f"_win.{c}").alias(c) for c in kept])
    return out.select(*[c for c in rows.columns if c in keys or c in kept])


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ORDER_KEY,
    version_columns: Sequence[str] | None = None,
    source_unique: bool = True,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``; nothing is deleted.

    Every target row whose key equals a source key takes all source values,
    nulls included (repeated target rows all change); source rows without a
    match are added once; other target rows stay as they are.  ``source``
    must be unique and non-null on ``keys`` (see ``require_valid_keys``).
    Merging the same source twice gives the same result as once.

    The update is a left outer join of the target with the source, which
    adaptive execution can split when one key holds many target rows; new
    rows come from an outer join of the source with those of its keys that the
    target holds.  Both joins take the source in the same form, so its rows are
    shuffled once for the two.

    With ``version_columns`` (present in both frames) a matched source row
    wins only if its version is greater than the target row's, or the target
    row has none; merges then commute, so micro-batches may arrive in any
    grouping or order.

    With ``source_unique=False`` the source may repeat a key: a matched
    target row still stays one row and takes the values of one source row
    per key (the greatest, deterministically), while every source row of a
    new key is added.
    """
    keys = list(keys)
    columns = target.columns
    payload = [c for c in columns if c not in keys]
    one = source.select(*columns)
    if not source_unique:
        one = one.groupBy(*keys).agg(F.max(F.struct(*payload)).alias("_v")).select(
            *keys, *[F.col(f"_v.{c}").alias(c) for c in payload]
        )
    marked = [*[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_s_hit")]
    src = one.select(*marked)
    keyed = target.where(~_any_null(keys))
    cond = reduce(and_, [keyed[k] == src[f"_s_{k}"] for k in keys])
    take = F.col("_s_hit").isNotNull()
    if version_columns:
        newer = F.struct(*[F.col(f"_s_{c}") for c in version_columns]) > F.struct(
            *[keyed[c] for c in version_columns]
        )
        never_versioned = keyed[version_columns[0]].isNull()
        take = take & (never_versioned | newer)
    updated = keyed.join(src, cond, "left").select(
        *[F.when(take, F.col(f"_s_{c}")).otherwise(keyed[c]).alias(c) for c in columns]
    )
    # Of the target's keys only those of the source are grouped, which takes little memory if it is small.
    known = keyed.select(*keys).join(source.select(*keys), keys, "left_semi").distinct().withColumn("_t_hit", F.lit(True))
    cond = reduce(and_, [F.col(f"_s_{k}") == known[k] for k in keys])
    # Not an anti join: Spark would run that before the source's rows are reduced to one per key, and shuffle them again.
    new = source.select(*marked).join(known, cond, "left").where(F.col("_t_hit").isNull())
    added = new.select(*[F.col(f"_s_{c}").alias(c) for c in columns])
    return updated.unionByName(added).unionByName(target.where(_any_null(keys)))


def replace_groups(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = ("sales_order_number",)
) -> DataFrame:
    """Replace whole groups: drop every target row whose key occurs in the
    source, then add all source rows.  No uniqueness is required."""
    keys = list(keys)
    incoming = source.select(*keys).where(~_any_null(keys)).distinct()
    kept = target.join(incoming, keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def order_range(order_number: str = "sales_order_number") -> Column:
    """The range of a million order numbers that a line belongs to; empty for numbers of another form."""
    return F.regexp_extract(order_number, "^([A-Za-z]{0,8}[0-9]{0,12})[0-9]{6}$", 1)
