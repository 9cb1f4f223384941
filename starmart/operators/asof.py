"""What was known of a key at the time of each row, without comparing rows with periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored


def known_at(rows: DataFrame, facts: DataFrame, key: str, at: str, since: str, value: str) -> DataFrame:
    """``rows`` with the greatest ``value`` that ``facts`` had for their ``key`` since a time not after ``at``.

    ``value`` is of an orderable type; lead a struct with the time to get the
    latest.  It is null where the key or time is null or nothing was known yet.

    Both tables are merged in order of key and time and cut into ranges of even
    size, wherever a range ends.  Each range is scanned on its own, and what was
    known at its start is carried over from the ranges before.  So the rows of a
    frequent key are spread over as many tasks as they need.
    """
    have = F.col(key).isNotNull() & F.col(at).isNotNull()
    merged = rows.where(have).select(
        F.col(key).alias("key"), F.col(at).alias("at"), F.lit(1).alias("side"), F.xxhash64("*").alias("spread"), F.struct("*").alias("row")
    )
    known = facts.select(F.col(key).alias("key"), F.col(since).alias("at"), F.lit(0).alias("side"), F.lit(0).cast("bigint").alias("spread"), F.col(value).alias("known"))
    ranges = merged.unionByName(known.dropna(subset=["key", "at"]), allowMissingColumns=True)
    # Stored, so that a lost executor can't move the borders between ranges.
    ranges = stored(ranges.repartitionByRange("key", "at", "side", "spread").withColumn("range", F.spark_partition_id()), "as-of")

    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("key", "range").agg(F.max("known").alias("known")).select("key", "range", F.max("known").over(before).alias("carried"))
    # Only a range's first key can have begun in an earlier range, so there are fewer rows than ranges.
    carried = F.broadcast(carried.where("carried IS NOT NULL"))
    so_far = Window.partitionBy("key", "range").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranges.withColumn("known", F.max("known").over(so_far)).where("side = 1").join(carried, ["key", "range"], "left")
    found = found.select("row.*", F.greatest("known", "carried").alias(value))
    unknown = rows.where(~have).select("*", F.lit(None).cast(facts.schema[value].dataType).alias(value))
    return found.unionByName(unknown)
