"""Customer, product and date dimensions built from silver order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar_columns, normalize_email, trim_spaces
from starmart.operators.numbering import number_members
from starmart.sources.schemas import DIM_DATE_COLUMNS


def distinct_members(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of the projected columns; nulls compare equal."""
    return df.select(*columns).distinct()


def customer_members(silver: DataFrame) -> DataFrame:
    """Distinct (name, email) pairs with at least one part present."""
    pairs = silver.select(
        trim_spaces("customer_name").alias("customer_name"),
        normalize_email("customer_email").alias("customer_email"),
    )
    return pairs.dropna(how="all").distinct()


def dim_customer(silver: DataFrame, partitions: int | None = None) -> DataFrame:
    """One keyed row per distinct (name, email) pair.

    One email under two spellings of a name is two customers.  Keys are dense,
    1..N by name then email, nulls first, code-point order.
    """
    keyed = number_members(
        customer_members(silver), ["customer_name", "customer_email"], "customer_key", partitions
    )
    return keyed.select("customer_key", "customer_name", "customer_email")


def product_members(silver: DataFrame) -> DataFrame:
    """Distinct non-null trimmed product names (case-sensitive)."""
    names = silver.select(trim_spaces("product_name").alias("product_name"))
    return names.where(F.col("product_name").isNotNull()).distinct()


def dim_product(silver: DataFrame, partitions: int | None = None) -> DataFrame:
    """One keyed row per distinct product name, keys 1..N in code-point order."""
    keyed = number_members(product_members(silver), ["product_name"], "product_key", partitions)
    return keyed.select("product_key", "product_name")


def dim_date(rows: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Ten calendar columns for each date that occurs; gaps are not filled."""
    dates = rows.select(F.col(date_column).alias("date")).where(F.col("date").isNotNull())
    cols = calendar_columns("date")
    return dates.distinct().select(*[cols[c].alias(c) for c in DIM_DATE_COLUMNS])
