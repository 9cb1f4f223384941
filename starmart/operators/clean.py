"""Cleaning bronze order lines into silver rows (projection only, no shuffle)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import (
    clean_email,
    clean_text,
    line_amount,
    load_timestamp,
    parse_date,
    trim_spaces,
)
from starmart.sources.schemas import MONEY, SILVER_COLUMNS


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the string columns of ``df``, taken from its schema."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in skip
    ]


def trim_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Trim U+0020 spaces from every string column, keys included."""
    return df.withColumns({c: trim_spaces(c) for c in string_columns(df, exclude)})


def blank_to_null(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Turn empty text into null in every string column."""
    return df.withColumns(
        {c: F.nullif(F.col(c), F.lit("")) for c in string_columns(df, exclude)}
    )


def trim_and_null_blanks(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Trim every string column and null the blanks, in one projection."""
    return df.withColumns({c: clean_text(c) for c in string_columns(df, exclude)})


def silver_columns(
    raw: DataFrame, loaded_at: dt.datetime | Column | None = None, strict_dates: bool = False
) -> dict[str, Column]:
    """Expressions for the eleven silver columns from the nine bronze columns."""
    quantity = F.col("quantity").cast("int")
    unit_price = F.col("unit_price").cast(MONEY)
    tax_amount = F.col("tax_amount").cast(MONEY)
    return {
        "sales_order_number": clean_text("sales_order_number"),
        "line_number": F.col("line_number").cast("int"),
        "customer_name": clean_text("customer_name"),
        "customer_email": clean_email("customer_email"),
        "product_name": clean_text("product_name"),
        "quantity": quantity,
        "unit_price": unit_price,
        "tax_amount": tax_amount,
        "order_date": parse_date(clean_text("order_date_raw"), strict=strict_dates),
        "gross_amount": line_amount(quantity, unit_price),
        "etl_loaded_at": load_timestamp(loaded_at),
    }


def clean_order_lines(
    raw: DataFrame,
    loaded_at: dt.datetime | Column | None = None,
    carry: Iterable[str] = (),
    strict_dates: bool = False,
) -> DataFrame:
    """Nine raw bronze columns to the eleven silver columns.

    Drops no rows and removes no duplicates.  ``carry`` names extra input
    columns (landing id, file, row) that are kept in front, for later
    ordering or reporting.  Cleaning is idempotent on its own output.
    """
    exprs = silver_columns(raw, loaded_at, strict_dates)
    carried = [F.col(c) for c in carry]
    return raw.select(*carried, *[exprs[c].alias(c) for c in SILVER_COLUMNS])
