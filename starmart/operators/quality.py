"""Data-quality reports over landed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clean_text, parse_date, utc_date
from starmart.operators.clean import clean_order_lines
from starmart.sources.schemas import ORDER_KEY

HEADER_TEXT = "sales_order_number"


def data_quality_report(landed: DataFrame) -> DataFrame:
    """Per landing: rows, repeats, header rows, null keys, bad dates, missing
    amounts and returns.

    Landed rows equal in (batch_id, file_name, row_in_file) are copies of one
    another, so the distinct rows of a landing are counted on those narrow
    columns alone; every other figure is a conditional count that Spark
    combines map-side, so the full rows are never shuffled.
    """
    cleaned = clean_order_lines(landed, carry=["batch_id", "file_name", "row_in_file", "order_date_raw"])
    header = F.col("sales_order_number") == HEADER_TEXT
    null_key = F.col("sales_order_number").isNull() | F.col("line_number").isNull()
    bad_date = F.col("order_date_raw").isNotNull() & F.col("order_date").isNull()
    null_amount = F.col("quantity").isNull() | F.col("unit_price").isNull()
    negative = F.col("quantity") < 0
    return cleaned.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("file_name", "row_in_file")).alias("repeated_rows"),
        F.count_if(header).alias("header_rows"),
        F.count_if(null_key).alias("null_key_rows"),
        F.count_if(bad_date).alias("bad_date_rows"),
        F.count_if(null_amount).alias("null_amount_rows"),
        F.count_if(F.coalesce(negative, F.lit(False))).alias("negative_quantity_rows"),
    )


def quarantine_reason_raw():
    """First failing reason of a raw landed row, or null when it can load:
    a header row, a row without a usable key, or an unparseable date."""
    order = clean_text("sales_order_number")
    return (
        F.when(order == HEADER_TEXT, F.lit("header"))
        .when(order.isNull() | F.col("line_number").isNull(), F.lit("null_key"))
        .when(
            F.col("order_date_raw").isNotNull() & parse_date(clean_text("order_date_raw")).isNull(),
            F.lit("bad_date"),
        )
    )


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Files landed more than once within one landing, with the copy factor."""
    grouped = landed.groupBy("batch_id", "file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("row_in_file").alias("n_lines")
    )
    copies = F.when(
        F.col("n_rows") % F.col("n_lines") == 0, (F.col("n_rows") / F.col("n_lines")).cast("bigint")
    )
    return grouped.where(F.col("n_rows") > F.col("n_lines")).withColumn("copies", copies)


def late_arrivals(cleaned: DataFrame, max_days: int = 7) -> DataFrame:
    """Per landing, lines that arrived more than ``max_days`` after their order
    date (UTC calendar date of the landing), and the largest lag."""
    lag = F.datediff(utc_date("landed_at"), F.col("order_date"))
    late = cleaned.where(F.col("order_date").isNotNull()).withColumn("_lag", lag)
    return (
        late.where(F.col("_lag") > max_days)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("_lag").cast("int").alias("max_lag_days"))
    )


VERSION_COLUMNS = [
    "order_date",
    "customer_name",
    "customer_email",
    "product_name",
    "quantity",
    "unit_price",
    "tax_amount",
]


def correction_audit(cleaned: DataFrame) -> DataFrame:
    """Order lines landed in two or more batches, with their distinct versions.

    Rows are first reduced to distinct (key, batch, version) triples, so the
    distinct counts below work on small groups.
    """
    keyed = cleaned.where(F.col("sales_order_number").isNotNull() & F.col("line_number").isNotNull())
    version = F.struct(*[F.col(c) for c in VERSION_COLUMNS]).alias("_version")
    triples = keyed.select(*ORDER_KEY, "batch_id", version).distinct()
    per_key = triples.groupBy(*ORDER_KEY).agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct("_version").alias("n_versions"),
    )
    return per_key.where(F.col("n_batches") >= 2)


def current_files(landed: DataFrame) -> DataFrame:
    """The bronze folder as same-named replacement leaves it: each file name
    in its latest landing only, one row per line position."""
    latest = landed.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    rows = landed.join(latest, ["file_name", "batch_id"], "left_semi")
    return rows.dropDuplicates(["file_name", "row_in_file"]).select(*landed.columns)
