"""The golden seven-line batch and helpers to turn CSV text into bronze rows.

The names, emails and products are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

GOLDEN_LINES = [
    'A1,1,2021-01-01,  Kim Lee ,KIM@Example.com,"Frame, 48",2,10.5,1.68',
    'A1,2,2021-01-01,Kim Lee,kim@example.com,"Wheel 26""",1,1.00005,0',
    "A2,1,2021-01-03,,solo@example.com,Bell,3,2,0.48",
    "A3,1,2020-02-29,kim lee,,Bell,-1,2,-0.16",
    "A4,1,2019-12-30,   ,,Bell,1,2,",
    "A5,1,2021-02-30,Kim Lee,kim@example.com,Bell,two,2,0.16",
    "A6,1,2021-01-03,Kim Lee,other@example.com,  ,1,5,0.4",
]
LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
