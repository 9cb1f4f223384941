"""Strict casts for order fields that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col

# Optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional sign, digits and an optional fraction; no exponent, no separators.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, CR)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def text_to_int(c: ColumnOrName) -> Column:
    """Integer text to int; anything else, or out of int range, is null."""
    s = strip_whitespace(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def text_to_decimal(c: ColumnOrName, precision: int = 18, scale: int = 4) -> Column:
    """Decimal text to decimal(p,s), rounding half up; out of range is null."""
    s = strip_whitespace(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(f"decimal({precision},{scale})"))
