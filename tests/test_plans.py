"""Plan shape: built-in expressions only, equi-joins, pruned scans."""

from __future__ import annotations

from starmart.operators.dimensions import product_members
from starmart.plans import landing, reports
from starmart.plans.star import build_star
from starmart.sources.tables import read_source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_and_reports_stay_in_the_jvm(spark, sf0001):
    star = build_star(read_source(spark, sf0001, "silver_current"))
    for df in (star.fact, reports.sales_by_customer(star), reports.sales_by_year_month(star),
               reports.top_products_by_revenue(star)):
        plan = physical(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        assert not any(node in plan for node in LOOP_JOINS), plan


def test_landing_lookups_are_equi_joins(spark, sf0001):
    for job in (landing.lookup_customer_key_job, landing.lookup_product_key_job):
        plan = physical(job(spark, sf0001))
        assert ("BroadcastHashJoin" in plan) or ("SortMergeJoin" in plan)
        assert not any(node in plan for node in LOOP_JOINS + PYTHON_NODES)


def test_dimension_scan_reads_one_column(spark, sf0001):
    plan = physical(product_members(read_source(spark, sf0001, "silver_current")))
    assert "ReadSchema: struct<product_name:string>" in plan
