"""Overlapping periods, found through buckets of days instead of comparing all periods of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(day: Column, days: int) -> Column:
    return F.floor(F.unix_date(day) / days)


def overlapping(left: DataFrame, right: DataFrame, on: Sequence[str], days: int = 32) -> DataFrame:
    """Each pair of a left and a right row with equal ``on`` whose periods share a day, once.

    Both tables have the dates ``first_day`` and ``last_day``, both included; a
    single day is a period too.  The result has ``on``, then every other column
    as a field of ``left`` and ``right``.  Rows with a null in ``on`` or in a date
    match nothing, nor does a period that ends before it begins.

    A period is copied to each bucket of ``days`` days that it touches, and rows
    meet within a bucket.  Two long periods meet in several; the pair is taken
    from the one where the later of them begins.
    """

    def bucketed(rows: DataFrame, side: str) -> DataFrame:
        first, last = (_bucket(F.col(c), days) for c in ("first_day", "last_day"))
        rows = rows.where("first_day <= last_day")
        return rows.select(*on, F.struct("*").alias(side), F.explode(F.sequence(first, last)).alias("_bucket"))

    later = F.greatest("left.first_day", "right.first_day")
    shared = (later <= F.least("left.last_day", "right.last_day")) & (F.col("_bucket") == _bucket(later, days))
    return bucketed(left, "left").join(bucketed(right, "right"), [*on, "_bucket"]).where(shared).select(*on, "left", "right")
