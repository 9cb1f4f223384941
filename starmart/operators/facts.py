"""The sales fact and its default aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key, line_amount, line_tax, line_total
from starmart.operators.lookups import lookup_key
from starmart.sources.schemas import FACT_COLUMNS

# Quantity and money columns of the fact that the warehouse sums by default.
DEFAULT_SUM_COLUMNS = [
    "quantity",
    "unit_price",
    "tax_amount",
    "sales_amount",
    "tax_amount_line",
    "total_amount",
]


def fact_sales(silver: DataFrame, customers: DataFrame | None, products: DataFrame | None) -> DataFrame:
    """One fact row per silver row with three dimension keys and exact amounts.

    Without a dimension its key column is left out, and so is its join.

    The customer matches on name and email with null read as '' on both sides;
    the product matches its name exactly.  The date dimension holds every
    non-null order date of the same silver rows keyed by yyyyMMdd, so its key
    is computed from the date itself instead of joined.  Unmatched keys stay
    null and the rows are kept.
    """
    rows, keys = silver, []
    if customers is not None:
        rows = lookup_key(
            rows,
            customers,
            [("customer_name", "customer_name"), ("customer_email", "customer_email")],
            "customer_key",
            nulls_match=True,
            unique=True,
        )
        keys.append("customer_key")
    if products is not None:
        rows = lookup_key(rows, products, [("product_name", "product_name")], "product_key", unique=True)
        keys.append("product_key")
    facts = rows.select(
        "sales_order_number",
        "line_number",
        *keys,
        date_key("order_date").alias("date_key"),
        "order_date",
        "quantity",
        "unit_price",
        "tax_amount",
        line_amount("quantity", "unit_price").alias("sales_amount"),
        line_tax("tax_amount").alias("tax_amount_line"),
        line_total("quantity", "unit_price", "tax_amount").alias("total_amount"),
        "etl_loaded_at",
    )
    return facts.select(*[c for c in FACT_COLUMNS if c in facts.columns])


def missing_key_condition(keys: Sequence[str] = ("customer_key", "product_key", "date_key")):
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else (cond | F.col(k).isNull())
    return cond


def missing_key_rows(fact: DataFrame, keys: Sequence[str] = ("customer_key", "product_key", "date_key")) -> DataFrame:
    """Fact rows in which any dimension key is null, once each."""
    return fact.where(missing_key_condition(keys))


def missing_key_count(fact: DataFrame, keys: Sequence[str] = ("customer_key", "product_key", "date_key")) -> DataFrame:
    """One row: all fact rows and those missing at least one key."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(missing_key_condition(keys)).alias("missing_key_rows"),
    )


def summarize(fact: DataFrame, by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Group by the caller's columns and sum the chosen numeric columns.

    By default only the six quantity and money columns are summed; keys and
    calendar numbers are never summed unless asked for.  Sums are exact
    decimals (or bigint for integers), skip nulls and are null when every
    value is null.  Spark aggregates partially before the shuffle, so a hot
    group costs no more than a cold one.
    """
    cols = list(columns) if columns is not None else DEFAULT_SUM_COLUMNS
    return fact.groupBy(*by).agg(*[F.sum(c).alias(c) for c in cols])
