"""CSV parsing (file scan and column parse), ZIP expansion and landing."""

from __future__ import annotations

import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T

SMALL = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("v", T.DecimalType(18, 4))]
)
MALFORMED = [
    ("k,n,v", "k", None, None, True),
    ('"x, ""y""",1,1.00005', 'x, "y"', 1, Decimal("1.0001"), False),
    ("b,two,2", "b", None, Decimal("2.0000"), True),
    ("c,3", "c", 3, None, True),
    ("d,4,4,extra", "d", 4, Decimal("4.0000"), True),
    (",5,5", None, 5, Decimal("5.0000"), False),
    ('"",6,6', None, 6, Decimal("6.0000"), False),
    ("e, 7 , 7.5 ", "e", None, None, True),
    ('f,8.0,"1,234.5"', "f", None, Decimal("1234.5000"), True),
    ("g,9,100000000000000", "g", 9, None, True),
]


def expected():
    return sorted(((k, n, v, bad) for _, k, n, v, bad in MALFORMED), key=repr)


def make_zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def archives_df(spark, items):
    import datetime as dt

    rows = [(aid, dt.datetime(2024, 1, aid), make_zip(m)) for aid, m in items]
    return spark.createDataFrame(rows, "archive_id bigint, fetched_at timestamp, content binary")


@pytest.mark.parametrize("text,expected", [("7", 7), (" -3 ", -3), ("+4", 4), ("two", None), ("8.0", None), ("99999999999", None)])
def test_text_to_int(spark, text, expected):
    from starmart.functions import text_to_int

    assert spark.createDataFrame([(text,)], "t string").select(text_to_int("t")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("1.00005", Decimal("1.0001")), (" 2 ", Decimal("2.0000")), ("-0.5", Decimal("-0.5000")),
    ("1,234.5", None), ("1e3", None), ("100000000000000", None), ("abc", None),
])
def test_text_to_decimal(spark, text, expected):
    from starmart.functions import text_to_decimal

    assert spark.createDataFrame([(text,)], "t string").select(text_to_decimal("t")).first()[0] == expected
