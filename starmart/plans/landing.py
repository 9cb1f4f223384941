"""Jobs over landed bronze order lines: cleaning, parsing, lookups, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    date_key,
    line_amount,
    line_tax,
    line_total,
    normalize_email,
    parse_date,
    trim_spaces,
)
from starmart.operators import quality, sketches
from starmart.operators.clean import clean_order_lines, trim_and_null_blanks
from starmart.operators.dimensions import dim_date
from starmart.operators.lookups import lookup_key
from starmart.operators.numbering import number_members
from starmart.operators.upsert import key_problems, latest_per_key
from starmart.sources.schemas import ORDER_KEY
from starmart.sources.tables import TableStore, read_source

# The load instant of reproducible runs: 2025-01-01 00:00:00 UTC.
LOAD_INSTANT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
LINE_ID = ["batch_id", "file_name", "row_in_file"]


def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "landed_lines")


def cleaned_landed(landed: DataFrame, loaded_at=LOAD_INSTANT, carry=LINE_ID) -> DataFrame:
    return clean_order_lines(landed, loaded_at, carry=carry)


# -- cleaning ----------------------------------------------------------------


def clean_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine raw bronze columns to the eleven clean silver columns."""
    return clean_order_lines(_landed(spark, source_dir), LOAD_INSTANT)


def trim_and_null_blanks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim every text column but the file name and null the blanks."""
    return trim_and_null_blanks(_landed(spark, source_dir), exclude=["file_name"])


def normalize_emails_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw email with its normalized form and row count."""
    landed = _landed(spark, source_dir).where(F.col("customer_email").isNotNull())
    counts = landed.groupBy("customer_email").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "customer_email", normalize_email("customer_email").alias("email_normalized"), "n_rows"
    )


def _date_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = _landed(spark, source_dir).where(F.col("order_date_raw").isNotNull())
    return landed.groupBy("order_date_raw").agg(F.count(F.lit(1)).alias("n_rows"))


def parse_order_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient parse of each distinct raw order date (invalid -> null)."""
    texts = _date_texts(spark, source_dir)
    return texts.select(
        "order_date_raw", parse_date(trim_spaces("order_date_raw")).alias("order_date"), "n_rows"
    )


def parse_order_dates_strict_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict parse: the query fails on the first invalid or blank date."""
    texts = _date_texts(spark, source_dir)
    return texts.select(
        "order_date_raw",
        parse_date(trim_spaces("order_date_raw"), strict=True).alias("order_date"),
        "n_rows",
    )


def line_amounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact net, tax and total of every landed line."""
    return _landed(spark, source_dir).select(
        *LINE_ID,
        line_amount("quantity", "unit_price").alias("sales_amount"),
        line_tax("tax_amount").alias("tax_amount_line"),
        line_total("quantity", "unit_price", "tax_amount").alias("total_amount"),
    )


def calendar_attributes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date-dimension rows for every valid order date of the landed lines."""
    return dim_date(cleaned_landed(_landed(spark, source_dir)))


# -- keys and lookups -------------------------------------------------------


def validate_source_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key groups of the cleaned bronze batch that must stop an upsert."""
    cleaned = clean_order_lines(_landed(spark, source_dir), LOAD_INSTANT)
    return key_problems(cleaned, ORDER_KEY)


def dedupe_source_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A valid merge source: no null keys, one row per key, latest landing wins."""
    return latest_per_key(cleaned_landed(_landed(spark, source_dir)), ORDER_KEY, LINE_ID)


def number_dimension_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..N for the distinct normalized emails, null first."""
    emails = _landed(spark, source_dir).select(
        normalize_email("customer_email").alias("customer_email")
    )
    keyed = number_members(emails.distinct(), ["customer_email"], "email_key")
    return keyed.select("email_key", "customer_email")


def lookup_customer_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse customer keys for landed lines, null and '' matching."""
    lines = cleaned_landed(_landed(spark, source_dir))
    dim = read_source(spark, source_dir, "wh_dim_customer")
    keyed = lookup_key(
        lines,
        dim,
        [("customer_name", "customer_name"), ("customer_email", "customer_email")],
        "customer_key",
        nulls_match=True,
        require_any=True,
    )
    return keyed.select(*LINE_ID, "customer_key")


def lookup_product_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse product keys for landed lines by exact name."""
    lines = cleaned_landed(_landed(spark, source_dir))
    dim = read_source(spark, source_dir, "wh_dim_product")
    keyed = lookup_key(lines, dim, [("product_name", "product_name")], "product_key")
    return keyed.select(*LINE_ID, "product_key")


def lookup_date_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date keys for landed lines.

    The date dimension of the landed lines holds exactly their distinct valid
    order dates keyed yyyyMMdd, so the key is computed from the date instead of
    joined; an unparseable date has no key.
    """
    lines = cleaned_landed(_landed(spark, source_dir))
    return lines.select(*LINE_ID, date_key("order_date").alias("date_key"))


# -- audits ----------------------------------------------------------------


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing, lines that arrived more than a week after the order date."""
    lines = cleaned_landed(_landed(spark, source_dir), carry=["batch_id", "landed_at"])
    return quality.late_arrivals(lines)


def correction_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines landed in several batches, with their distinct versions."""
    return quality.correction_audit(cleaned_landed(_landed(spark, source_dir)))


def data_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing, counts of the defects the silver load meets."""
    return quality.data_quality_report(_landed(spark, source_dir))


def duplicate_landing_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files a retried copy landed more than once within one landing."""
    return quality.duplicate_landings(_landed(spark, source_dir))


def current_bronze_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed file name in its latest landing only."""
    return quality.current_files(_landed(spark, source_dir))


def quarantine_lines(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (loadable raw rows, quarantine with the first
    failing reason).  Loadable rows are passed on unchanged."""
    tagged = landed.withColumn("_reason", quality.quarantine_reason_raw())
    loadable = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).select(*LINE_ID, F.col("_reason").alias("reason"))
    return loadable, quarantined


def quarantine_bad_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the landed rows that cannot be keyed or dated, load only the
    others into the current silver table, and return the quarantine."""
    from starmart.plans.silver import load_silver

    loadable, quarantined = quarantine_lines(_landed(spark, source_dir))
    store = TableStore(spark)
    store.overwrite(quarantined, "bronze", "quarantine")
    load_silver(store, loadable, LOAD_INSTANT, initial=read_source(spark, source_dir, "silver_current"))
    return store.read("bronze", "quarantine")


# -- approximate aggregates -------------------------------------------------


def approx_distinct_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customer emails per order month."""
    return sketches.approx_distinct_emails_by_month(read_source(spark, source_dir, "silver_current"))


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order totals per order year."""
    return sketches.order_value_quantiles(read_source(spark, source_dir, "silver_current"))


def approx_heavy_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of all landed lines."""
    return sketches.heavy_products(_landed(spark, source_dir))


