"""Lasting changes of pace in daily counts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def steady_periods(days: Sequence[int], counts: Sequence[int], length: int, penalty: float) -> list[tuple[int, int, int]]:
    """Cut the days 0 to ``length`` - 1 into periods of steady pace: ``(first day, last day, count)`` of each.

    ``counts`` belong to ascending ``days``; other days count 0.  A period with
    the sum S over D days is worth S ln(S / D), and each cut costs ``penalty``;
    the cuts chosen are worth most.  The best cuts are next to days that count, so
    only those are tried.  A start that is worse than a later one by more than a
    period can make up for is never looked at again.
    """
    days, totals = np.asarray(days), np.append(0, np.cumsum(counts))
    cuts = np.unique(np.concatenate([[0, length], days, days + 1]))
    before = totals[np.searchsorted(days, cuts)]  # the count of all days before each cut
    best, start = np.zeros(len(cuts)), np.zeros(len(cuts), int)
    best[0] = penalty  # the first period needs no cut
    open_starts = np.array([0])
    for i in range(1, len(cuts)):
        total = before[i] - before[open_starts]
        worth = best[open_starts] + total * np.log(np.maximum(total, 1) / (cuts[i] - cuts[open_starts]))
        top = int(np.argmax(worth))
        best[i], start[i] = worth[top] - penalty, open_starts[top]
        open_starts = np.append(open_starts[worth >= best[i]], i)
    periods, i = [], len(cuts) - 1
    while i > 0:
        periods.append((int(cuts[start[i]]), int(cuts[i]) - 1, int(before[i] - before[start[i]])))
        i = start[i]
    return periods[::-1]


def pace_changes(series: Column, length: int, penalty: float | None = None) -> Column:
    """Periods of steady pace of ``array<struct<day, count>>``, as ``array<struct<first_day, last_day, total>>``.

    Days are numbered from 0 to ``length`` - 1.  The penalty of a cut is 1.5 times
    the logarithm of ``length`` unless given.
    """
    penalty = 1.5 * math.log(length) if penalty is None else penalty
    names = ("first_day", "last_day", "total")

    @F.arrow_udf("array<struct<first_day: int, last_day: int, total: bigint>>")
    def periods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("first_day", pa.int32()), ("last_day", pa.int32()), ("total", pa.int64())]))
        for batch in batches:
            found = [steady_periods([d["day"] for d in s], [d["count"] for d in s], length, penalty) for s in batch.to_pylist()]
            yield pa.array([[dict(zip(names, p)) for p in x] for x in found], kind)

    return periods(F.array_sort(series))
