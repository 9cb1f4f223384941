"""Column expressions: text cleaning, dates, casts and line amounts."""

from starmart.functions.amounts import line_amount, line_tax, line_total
from starmart.functions.casts import text_to_decimal, text_to_int
from starmart.functions.dates import (
    calendar_columns,
    date_key,
    is_weekend,
    iso_week,
    parse_date,
)
from starmart.functions.text import (
    blank_to_null,
    clean_email,
    clean_text,
    load_timestamp,
    normalize_email,
    trim_spaces,
    utc_date,
)

__all__ = [
    "blank_to_null",
    "calendar_columns",
    "clean_email",
    "clean_text",
    "date_key",
    "is_weekend",
    "iso_week",
    "line_amount",
    "line_tax",
    "line_total",
    "load_timestamp",
    "normalize_email",
    "parse_date",
    "text_to_decimal",
    "text_to_int",
    "trim_spaces",
    "utc_date",
]
