"""Streams of user events: visits per user, and purchases that follow clicks.

Events carry wall-clock times without a zone.  Streams need instants, so times are
read as if they were in UTC, whatever the session's zone, and turned back in the
results.  Rows must come in order of time up to ``delay``; later ones are dropped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH = "1970-01-01"
_COUNTS = ["events", "purchases"]
_VISITS_SCHEMA = ", ".join(f"{c} bigint" for c in ["user_id", "began", "ended", *_COUNTS])
MATCHES_SCHEMA = "user_id bigint, click_id bigint, clicked_at timestamp_ntz, purchase_id bigint, purchased_at timestamp_ntz"


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a time without a zone."""
    return ((F.col(time) - F.lit(_EPOCH).cast("timestamp_ntz")).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def _wall_clock(micros: str) -> Column:
    seconds = (F.col(micros) / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


# -- visits --------------------------------------------------------------------


def _joined(parts: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Parts of visits joined wherever one begins at most ``gap`` after the user's earlier ones end."""
    parts = parts.sort_values(["user_id", "began"])
    latest = parts.groupby("user_id")["ended"].cummax().shift()
    begins = (parts["user_id"] != parts["user_id"].shift()) | (parts["began"] > latest + gap)
    figures = {"user_id": "first", "began": "first", "ended": "max"} | dict.fromkeys(_COUNTS, "sum")
    return parts.groupby(begins.cumsum(), sort=False).agg(figures)


def visits(events: DataFrame, gap_minutes: int = 30, delay: str = "10 minutes") -> DataFrame:
    """Ended visits of a stream of ``(user_id, ts, event_type)``: ``(user_id, began, ended, events, purchases)``.

    A visit goes on while the next event comes at most ``gap_minutes`` after the
    one before.  Times are in microseconds.  Rows without a user or time are left
    out.  Events are first joined to parts of visits where they are read, so a
    busy user sends few rows.  Open visits are kept as state, which is freed when
    they are returned, once no event can prolong them.
    """
    gap = gap_minutes * 60_000_000
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("bigint")
    rows = events.where("ts IS NOT NULL AND user_id IS NOT NULL").select(
        "user_id", _micros("ts").alias("began"), _micros("ts").alias("ended"), F.lit(1).cast("bigint").alias("events"), purchase.alias("purchases")
    )
    parts = rows.mapInPandas(lambda frames: (_joined(frame, gap) for frame in frames), _VISITS_SCHEMA)
    timed = parts.withColumn("time", F.timestamp_micros("began")).withWatermark("time", delay)
    # Windows are joined when one begins no later than the other ends.
    lasts = F.make_interval(secs=((F.col("ended") - F.col("began") + gap) / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    joined = timed.groupBy("user_id", F.session_window("time", lasts).alias("visit")).agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return joined.select("user_id", *_span("visit", gap), *_COUNTS)


def _span(window: str, gap: int) -> list[Column]:
    """First and last event of a visit's window."""
    return [F.unix_micros(f"{window}.start").alias("began"), (F.unix_micros(f"{window}.end") - gap).alias("ended")]


def run_visits(events: DataFrame, output_path: str, checkpoint: str, **settings: int | str) -> None:
    """Append ended visits to a folder until the available events are read."""
    _append(visits(events, **settings), output_path, checkpoint)


def read_visits(spark: SparkSession, output_path: str, checkpoint: str, gap_minutes: int = 30) -> DataFrame:
    """Ended visits, and those still open as they stand in the stream's state; with the gap that they were found by."""
    ended = spark.read.schema(_VISITS_SCHEMA).parquet(output_path)
    held = spark.read.format("statestore").load(checkpoint)
    # Both sums have the same name there, so fields are taken by position.
    state = F.col("value").cast("struct<user_id: bigint, visit: struct<start: timestamp, end: timestamp>, events: bigint, purchases: bigint>")
    still_open = held.select(state.alias("open")).select("open.user_id", *_span("open.visit", gap_minutes * 60_000_000), *[f"open.{c}" for c in _COUNTS])
    return ended.unionByName(still_open).select(
        "user_id",
        _wall_clock("began").alias("session_start"),
        _wall_clock("ended").alias("session_end"),
        F.col("events").alias("event_count"),
        F.col("purchases").alias("purchase_count"),
    )


# -- purchases after clicks ------------------------------------------------------


def purchases_after_clicks(clicks: DataFrame, purchases: DataFrame, hours: int = 24, delay: str = "10 minutes") -> DataFrame:
    """Each click with each purchase of the same user at most ``hours`` later, both streams of ``(event_id, user_id, ts)``.

    Watermarks on both sides tell when a row can't match any more; it is then
    dropped from state.  The slower stream sets the pace, so either may run ahead.
    """

    def timed(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.where("ts IS NOT NULL AND user_id IS NOT NULL")
        return rows.select(
            F.col("user_id").alias(f"{name}_user"), F.col("event_id").alias(f"{name}_id"), F.col("ts").alias(f"{name}_ts"), F.timestamp_micros(_micros("ts")).alias(f"{name}_time")
        ).withWatermark(f"{name}_time", delay)

    within = F.expr(f"click_user = purchase_user AND purchase_time >= click_time AND purchase_time <= click_time + INTERVAL {hours} HOURS")
    return timed(clicks, "click").join(timed(purchases, "purchase"), within).select(
        F.col("click_user").alias("user_id"), "click_id", F.col("click_ts").alias("clicked_at"), "purchase_id", F.col("purchase_ts").alias("purchased_at")
    )


def run_purchases_after_clicks(clicks: DataFrame, purchases: DataFrame, output_path: str, checkpoint: str, **settings: int | str) -> None:
    """Append matches, of ``MATCHES_SCHEMA``, to a folder until the available rows of both streams are read."""
    _append(purchases_after_clicks(clicks, purchases, **settings), output_path, checkpoint)


def _append(rows: DataFrame, output_path: str, checkpoint: str) -> None:
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output_path)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
