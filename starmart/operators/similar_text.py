"""Pairs of texts that a few edits turn into each other.

A text is cut into one more segment than there may be edits, so at least one
segment comes through unharmed.  It can't have moved farther than the edits on
either side of it allow.  Texts therefore meet on a segment, its number and the
length of the text it comes from, and only those that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, i: int, segments: int) -> tuple[Column, Column]:
    """Start, from 0, and length of segment ``i`` in a text; the last ones are longer by one where it doesn't divide evenly."""
    size, longer = F.floor(length / segments), length % segments
    later = F.greatest(F.lit(0), i - (segments - longer))
    return i * size + later, size + F.when(longer >= segments - i, 1).otherwise(0)


def similar_pairs(texts: DataFrame, column: str, edits: int = 2) -> DataFrame:
    """``(left, right, edits)`` for each unordered pair of different texts within ``edits`` edits.

    An edit inserts, deletes or replaces one Unicode code point.  ``left`` and
    ``right`` hold whole rows of ``texts``, whose ``column`` must be distinct;
    ``right`` has the longer text, or the greater one of equal length.  Null and
    empty texts are left out.  Texts shorter than the number of segments share
    empty ones, so all of them are compared with each other.
    """
    texts = texts.where(F.length(column) > 0).select(F.struct("*").alias("row"), F.col(column).alias("text"), F.length(column).alias("length"))
    segments = edits + 1
    own, wanted = [], []
    for i in range(segments):
        start, size = _segment(F.col("length"), i, segments)
        own.append(F.xxhash64("length", F.lit(i), F.substring("text", start + 1, size)))
        for longer in range(edits + 1):
            length = F.col("length") - longer
            start, size = _segment(length, i, segments)
            for moved in range(-((edits - longer) // 2), (edits + longer) // 2 + 1):
                at = start + moved
                fits = (length > 0) & (at >= 0) & (at + size <= F.col("length"))
                wanted.append(F.when(fits, F.xxhash64(length, F.lit(i), F.substring("text", at + 1, size))))
    left = texts.select("row", "text", "length", F.explode(F.array(*own)).alias("key")).alias("l")
    keys = F.array_compact(F.array_distinct(F.array(*wanted)))
    right = texts.select("row", "text", "length", F.explode(keys).alias("key")).alias("r")
    once = (F.col("l.length") < F.col("r.length")) | ((F.col("l.length") == F.col("r.length")) & (F.col("l.text") < F.col("r.text")))
    distance = F.levenshtein("l.text", "r.text", edits)
    pairs = left.join(right, (F.col("l.key") == F.col("r.key")) & once & (distance >= 0))
    # A pair may meet on several segments.
    return pairs.groupBy("l.text", "r.text").agg(
        F.first("l.row").alias("left"), F.first("r.row").alias("right"), F.first(distance).alias("edits")
    ).select("left", "right", "edits")
