"""Date parsing and calendar attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col

# Only the exact shape yyyy-MM-dd (4, 2 and 2 ASCII digits) is a valid order date.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date.

    Lenient mode gives null for anything that is not exactly that shape or not a
    real calendar day (``2023-02-30``, ``2023-6-7``, a trailing time).  Strict
    mode fails the query on the first such value instead, naming it; null input
    stays null.  The check runs inside the JVM, so a strict write fails before
    any output is committed.
    """
    text = _col(c)
    parsed = F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))
    if not strict:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit("invalid order date: '"), text, F.lit("'")))
    )


def date_key(d: ColumnOrName) -> Column:
    """The date as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week(d: ColumnOrName) -> Column:
    """ISO-8601 week number 1-53 (not tied to the calendar year)."""
    return F.weekofyear(_col(d))


def is_weekend(d: ColumnOrName) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def calendar_columns(d: ColumnOrName) -> dict[str, Column]:
    """The ten date-dimension columns of a date, in table order.

    ``year`` is the calendar year while ``week_of_year`` is the ISO week, so the
    pair does not identify a week around New Year.
    """
    d = _col(d)
    return {
        "date_key": date_key(d),
        "date": d,
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "day_of_week": F.date_format(d, "E"),
        "week_of_year": iso_week(d),
        "is_weekend": is_weekend(d),
    }
