"""Dense surrogate keys 1..N in natural order without a single-partition window.

``row_number()`` over an unpartitioned window moves every member to one task.
Instead the members are range-partitioned on the ordering columns and sorted
within each range; a row's position inside its range plus the number of
members in all earlier ranges is its global rank.  Range bounds come from
sampling, so the positioned members are checkpointed once: both the per-range
counts and the final keys are then computed from the same stored ranges, even
if an executor is lost and a stage reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

# monotonically_increasing_id() keeps the partition id in the upper 31 bits.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def number_members(
    members: DataFrame,
    order_by: Sequence[str],
    key: str = "key",
    partitions: int | None = None,
    key_type: str = "int",
) -> DataFrame:
    """Add ``key`` = 1..N over distinct ``members``, ascending, nulls first.

    ``members`` must already be distinct on ``order_by``; strings compare by
    code point (Spark's binary order).  The result is independent of
    ``partitions`` and of how the input was partitioned.
    """
    spark = members.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    # The range sample and the checkpoint write both read the members; keep
    # them so the upstream distinct runs once (a lost block is recomputed).
    cached = members.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        positioned = (
            cached.repartitionByRange(n, *ordering)
            .sortWithinPartitions(*ordering)
            .withColumn("_pos", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        cached.unpersist()
    tagged = positioned.withColumns(
        {
            "_range": F.shiftright("_pos", _PARTITION_SHIFT),
            "_local": F.col("_pos").bitwiseAND(F.lit(_POSITION_MASK)) + 1,
        }
    )
    # One row per range: at most ``n`` rows, so broadcasting it is bounded.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_range")
        .agg(F.max("_local").alias("_size"))
        .withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .select("_range", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(key, (F.col("_offset") + F.col("_local")).cast(key_type))
        .drop("_pos", "_range", "_local", "_offset")
    )
