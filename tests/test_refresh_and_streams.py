"""Whole refresh with restarts, per-landing replay, and the landing streams."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from starmart.session import new_work_dir
from starmart.sources.tables import TableStore, read_source
from starmart.streaming.landing_stream import (
    daily_sales,
    run_daily_sales,
    run_daily_sales_watermarked,
)
from tests.compare import canon


def multiset(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def fresh_store(spark, source_dir):
    return TableStore(spark)


TABLES = [("silver", "orders"), ("gold", "dim_customer"), ("gold", "dim_product"), ("gold", "dim_date"),
          ("gold", "fact_sales"), ("wh", "dim_customer"), ("wh", "dim_product"), ("wh", "dim_date"),
          ("wh", "fact_sales")]


def land_in_two_parts(spark, landed, folder):
    cut = 365
    for part in (landed.where(F.col("batch_id") <= cut), landed.where(F.col("batch_id") > cut)):
        part.repartition("batch_id").write.mode("append").partitionBy("batch_id").parquet(folder)
        yield


def stream_of(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 150).parquet(folder)


def test_daily_sales_stream_equals_batch(spark, sf0001):
    landed = read_source(spark, sf0001, "landed_lines")
    folder = new_work_dir(spark, "stream-src")
    checkpoint = new_work_dir(spark, "stream-cp")
    store = TableStore(spark)
    for _ in land_in_two_parts(spark, landed, folder):
        run_daily_sales(store, stream_of(spark, landed.schema, folder), checkpoint)
    assert multiset(store.read("gold", "daily_sales")) == multiset(daily_sales(landed))


@pytest.mark.parametrize("files", [1, 100])
def test_watermarked_sales_depend_on_each_lines_own_delay(spark, files):
    """Made-up landings: on time, just in time, too late, and dated ahead; with a restart in between."""
    day = dt.date(2023, 1, 1)
    landings = [(d, d - lag) for d in range(1, 31) for lag in ((0, 7, 8) if d > 8 else (0,))] + [(12, 25)]
    rows = [
        (batch, dt.datetime(2023, 1, 1, 5) + dt.timedelta(days=batch), f"SO{batch}-{ordered}", 1,
         str(day + dt.timedelta(days=ordered)), "Kim", "kim@x.example", "Bell", 1, Decimal(ordered), Decimal(0))
        for batch, ordered in landings
    ]
    schema = (
        "batch_id long, landed_at timestamp, sales_order_number string, line_number int, order_date_raw string, "
        "customer_name string, customer_email string, product_name string, quantity int, unit_price decimal(18,4), "
        "tax_amount decimal(18,4)"
    )
    landed = spark.createDataFrame(rows, schema)
    folder, out, checkpoint = (new_work_dir(spark, f"late-{x}") for x in ("src", "out", "cp"))
    for part in (landed.where("batch_id <= 15"), landed.where("batch_id > 15")):
        part.coalesce(1).sortWithinPartitions("batch_id").write.mode("append").partitionBy("batch_id").parquet(folder)
        source = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", files).parquet(folder)
        run_daily_sales_watermarked(source, out, checkpoint)
    got = {r.order_date: r.line_count for r in spark.read.parquet(out).collect()}
    # The latest order date is day 30 and the watermark trails it by eight days.
    want = {d: sum(o == d and 0 <= b - o <= 7 for b, o in landings) for d in range(1, 22)}
    assert got == {day + dt.timedelta(days=d): n for d, n in want.items() if n}
