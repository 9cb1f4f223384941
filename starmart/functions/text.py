"""Text and timestamp helpers shared by the cleaning steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip U+0020 spaces at both ends; tabs and no-break spaces stay.

    Spark's ``trim`` removes only the space character, which is exactly the
    cleaning rule of the silver load.
    """
    return F.trim(_col(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty text becomes null; other values pass through."""
    return F.nullif(_col(c), F.lit(""))


def clean_text(c: ColumnOrName) -> Column:
    """Trim spaces, then turn the empty string into null."""
    return blank_to_null(trim_spaces(c))


def normalize_email(c: ColumnOrName) -> Column:
    """Trim spaces and lower-case (locale-free); no validation."""
    return F.lower(trim_spaces(c))


def clean_email(c: ColumnOrName) -> Column:
    """Email as the silver load stores it: trimmed, blank as null, lower case."""
    return F.lower(clean_text(c))


def load_timestamp(at: dt.datetime | Column | None = None) -> Column:
    """The ``etl_loaded_at`` stamp: one fixed instant per refresh.

    A timezone-aware ``datetime`` is turned into epoch microseconds so the value
    does not depend on the session time zone; ``None`` means "now".
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    micros = (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(
        microseconds=1
    )
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    )
