"""Reports and audits over a small made-up silver table, with the rows they must return."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from starmart.plans import reports
from starmart.plans.star import build_star

JAN, FEB, MAR = dt.date(2023, 1, 2), dt.date(2023, 2, 4), dt.date(2023, 3, 7)  # Monday, Saturday, Tuesday
ROWS = [
    ("A1", 1, "Kim", "kim@x.example", "Bell", 2, D(10), D(1), JAN),
    ("A1", 2, "Kim", "kim@x.example", "Lamp", 1, D(5), None, JAN),
    ("A2", 1, "Kimberly", "kim@x.example", "Bell", -1, D(10), D(-1), FEB),
    ("A3", 1, "Lee", None, "Tube", 3, D(1), D(0), FEB),
    ("A4", 1, "Max", "max@x.example", "Bell", 1, D(10), D(1), MAR),
    ("A4", 2, "Max", "max@x.example", "Lamp", 1, D(5), D(1), MAR),
    (None, 1, None, None, None, 1, None, None, None),
]


@pytest.fixture(scope="module")
def silver(spark):
    loaded = dt.datetime(2023, 4, 1)
    rows = [(o, n, c, e, p, q, u, t, d, None if u is None else q * u, loaded) for o, n, c, e, p, q, u, t, d in ROWS]
    return spark.createDataFrame(
        rows,
        "sales_order_number string, line_number int, customer_name string, customer_email string, product_name string, "
        "quantity int, unit_price decimal(18,4), tax_amount decimal(18,4), order_date date, gross_amount decimal(30,4), "
        "etl_loaded_at timestamp",
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_sales_by_time(silver):
    star = build_star(silver, customers=False, products=False)
    assert {r[:4] for r in rows(reports.sales_by_year_month(star))} == {
        (2023, 1, 2, D(25)), (2023, 2, 2, D(-7)), (2023, 3, 2, D(15)), (None, None, 1, None)
    }
    assert {r[:4] for r in rows(reports.sales_by_weekday(star))} == {
        ("Mon", False, 2, D(25)), ("Sat", True, 2, D(-7)), ("Tue", False, 2, D(15))
    }


def test_reports_join_only_the_dimensions_they_use(silver):
    star = build_star(silver, customers=False, products=False)
    # The dates' attributes are the only join left.
    for report, joins in ((reports.sales_by_year_month, 1), (reports.sales_by_weekday, 1), (reports.summarize_by_date_key, 0)):
        assert report(star)._jdf.queryExecution().optimizedPlan().toString().count("Join ") == joins


def test_sales_by_product(silver):
    star = build_star(silver, customers=False)
    assert {r[1:5] for r in rows(reports.sales_by_product(star))} == {
        ("Bell", 3, 2, D(20)), ("Lamp", 2, 2, D(10)), ("Tube", 1, 3, D(3)), (None, 1, 1, None)
    }
    top = reports.top_products_by_revenue(star, 2).collect()
    assert [(r["rank"], r.product_name, r.revenue) for r in top] == [(1, "Bell", D(20)), (2, "Lamp", D(10))]


def test_sales_by_customer(silver):
    star = build_star(silver, products=False)
    found = {(r.customer_name, r.line_count, r.order_count, r.sales_amount) for r in reports.sales_by_customer(star).collect()}
    assert found == {("Kim", 2, 1, D(25)), ("Kimberly", 1, 1, D(-10)), ("Lee", 1, 1, D(3)), ("Max", 2, 1, D(15)), (None, 1, 0, None)}
    top = reports.top_customers_by_revenue(star, 1).collect()
    assert [(r["rank"], r.customer_name) for r in top] == [(1, "Kim")]


def test_orders_and_customers(silver):
    assert {r[:4] for r in rows(reports.order_totals(silver))} == {
        ("A1", 2, 3, D(25)), ("A2", 1, -1, D(-10)), ("A3", 1, 3, D(3)), ("A4", 2, 2, D(15))
    }
    assert rows(reports.customer_order_history(silver)) == {
        ("kim@x.example", JAN, FEB, 2, 3, 2), ("max@x.example", MAR, MAR, 1, 2, 1)
    }


def test_products_bought_together(silver):
    # Both orders with a lamp have a bell; three of the four orders do.
    assert rows(reports.products_bought_together(silver)) == {("Bell", "Lamp", 2, 3, 2, 2 * 4 / (3 * 2))}


def test_retention(silver):
    assert rows(reports.customer_retention_by_cohort(silver)) == {
        (JAN.replace(day=1), 0, 1, 1, D(25)), (JAN.replace(day=1), 1, 1, 1, D(-10)), (MAR.replace(day=1), 0, 1, 1, D(15))
    }
