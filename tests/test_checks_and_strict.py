"""Post-build checks and the strict date parse over the real tables."""

from __future__ import annotations

import pytest

from starmart.plans import landing, star


def test_star_checks_pass_on_current_silver(spark, sf001):
    rows = {r.check_name: r.passed for r in star.gold_consistency_check_job(spark, sf001).collect()}
    assert rows == {
        "fact_rows": True,
        "sales_amount": True,
        "customer_keys": True,
        "product_keys": True,
        "customer_members_unique": True,
        "date_keys_unique": True,
    }


def test_strict_parse_names_an_invalid_value(spark, sf001):
    with pytest.raises(Exception, match="invalid order date: '"):
        landing.parse_order_dates_strict_job(spark, sf001).collect()


def test_strict_parse_passes_valid_dates(spark):
    df = spark.createDataFrame([(" 2024-02-29",), ("2023-01-01",), (None,)], "order_date_raw string")
    from starmart.functions import parse_date, trim_spaces

    got = [r[0] for r in df.select(parse_date(trim_spaces("order_date_raw"), strict=True)).collect()]
    assert [str(x) if x else None for x in got] == ["2024-02-29", "2023-01-01", None]
