"""Streams of landed order lines: upsert into silver, running daily sales.

Both read landed lines with any Structured Streaming source and keep their
progress in a checkpoint, so a stop and restart neither repeats nor skips
lines.  The silver upsert keeps the winning line's landing id with each row
and lets a line replace a row only if it landed later, which makes the result
independent of how lines are grouped into micro-batches or of replays.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import utc_date
from starmart.operators.clean import clean_order_lines
from starmart.operators.upsert import latest_per_key, merge_upsert, order_range
from starmart.sources.schemas import ORDER_KEY, SILVER_COLUMNS
from starmart.sources.tables import TableStore

LINE_ID = ["batch_id", "file_name", "row_in_file"]


def daily_sales(lines: DataFrame) -> DataFrame:
    """Lines, units and exact net sales per non-null order date (batch or stream)."""
    cleaned = clean_order_lines(lines).where(F.col("order_date").isNotNull())
    return cleaned.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("sales_amount"),
    )


def run_daily_sales(store: TableStore, lines: DataFrame, checkpoint: str, table=("gold", "daily_sales")) -> None:
    """Run the running daily totals until the available lines are consumed.

    The aggregate state lives in the checkpoint; every micro-batch rewrites
    the small result table (one row per order date) in complete mode.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        store.overwrite(batch, *table)

    query = (
        daily_sales(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_sales_watermarked(lines: DataFrame, delay_days: int = 7) -> DataFrame:
    """Final daily sales of lines that landed at most ``delay_days`` after their order date.

    Each line's own delay decides whether it counts, so the totals don't depend
    on how lines are grouped into micro-batches.  The watermark only closes
    days: it trails the latest order date by a day more than the delay, so as
    long as landings are read in order no line that counts finds its day
    closed.  Order dates after the landing day are left out; they would close
    days too early.  Days are those of UTC, whatever the session's zone.
    """
    delay = F.date_diff(utc_date("landed_at"), "order_date")
    cleaned = clean_order_lines(lines, carry=["landed_at"]).where(delay.between(0, delay_days))
    timed = cleaned.withColumn("_event", F.timestamp_seconds(F.unix_date("order_date").cast("bigint") * 86_400)).withWatermark(
        "_event", f"{delay_days + 1} days"
    )
    per_day = timed.groupBy(F.window("_event", "1 day")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("sales_amount"),
    )
    return per_day.select(
        utc_date("window.start").alias("order_date"), "line_count", "quantity", "sales_amount"
    )


def run_daily_sales_watermarked(lines: DataFrame, output_path: str, checkpoint: str, delay_days: int = 7) -> None:
    """Append finalized days to a parquet folder (exactly once via the sink log)."""
    query = (
        daily_sales_watermarked(lines, delay_days)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def versioned_silver(silver: DataFrame) -> DataFrame:
    """A silver table prepared for streaming upserts: the landing id of the
    winning line is kept per row (null for rows no stream has touched)."""
    return silver.select(
        *SILVER_COLUMNS,
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("row_in_file"),
    )


def upsert_micro_batch(store: TableStore, lines: DataFrame, table=("silver", "orders")) -> None:
    """Merge one micro-batch of landed lines into the versioned silver table.

    Each line is stamped with its own landing time; per key the latest line
    wins, and it replaces the stored row only if it landed later.
    """
    cleaned = clean_order_lines(lines, F.col("landed_at"), carry=LINE_ID)
    source = latest_per_key(cleaned, ORDER_KEY, LINE_ID, keep_order_columns=True)
    source = source.select(*SILVER_COLUMNS, *LINE_ID)
    store.merge(source, partial(merge_upsert, version_columns=LINE_ID), order_range(), *table, keys=ORDER_KEY)


def run_silver_stream(
    store: TableStore, lines: DataFrame, checkpoint: str, table=("silver", "orders"), keep_seconds: float = 3600
) -> None:
    """Upsert every micro-batch of the landing stream into silver.

    What a merge replaces is deleted after ``keep_seconds``, so that a long
    stream doesn't fill the disk; no query on the table may take longer.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_micro_batch(store, batch, table)
        store.remove_replaced(*table, keep_seconds)

    query = (
        lines.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
