"""Operator properties checked against brute-force versions on small data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import sketches
from starmart.operators.dimensions import dim_customer
from starmart.operators.components import component_roots
from starmart.operators.identity import identity_clusters
from starmart.operators.lookups import lookup_key
from starmart.operators.numbering import number_members
from starmart.sources.tables import read_source


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_dense_keys_match_global_row_number(spark, sf001, partitions):
    # Odd members made up for the test: null, empty, tab, no-break space, case pairs.
    odd = spark.createDataFrame([(None,), ("",), ("\tb",), ("b ",), ("B",), ("b",), ("é",)], "customer_email string")
    emails = read_source(spark, sf001, "landed_lines").select("customer_email").unionByName(odd).distinct()
    keyed = number_members(emails.repartition(partitions), ["customer_email"], "k", partitions)
    expected = emails.select(
        "customer_email",
        F.row_number().over(Window.orderBy(F.col("customer_email").asc_nulls_first())).alias("k"),
    )
    got = sorted(((r.k, r.customer_email) for r in keyed.collect()), key=lambda t: t[0])
    want = sorted(((r.k, r.customer_email) for r in expected.collect()), key=lambda t: t[0])
    assert got == want
    assert [k for k, _ in got] == list(range(1, len(got) + 1))


def test_identity_clusters_match_union_find(spark, sf001):
    members = dim_customer(read_source(spark, sf001, "silver_current"))
    got = {r.customer_key: (r.cluster_id, r.cluster_size) for r in identity_clusters(members).collect()}
    rows = members.collect()
    parent = {r.customer_key: r.customer_key for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_email, by_name = defaultdict(list), defaultdict(list)
    for r in rows:
        if r.customer_email is not None:
            by_email[r.customer_email].append(r)
        if r.customer_name is not None:
            by_name[r.customer_name.lower()].append(r)
    for group in by_email.values():
        for r in group[1:]:
            union(group[0].customer_key, r.customer_key)
    for group in by_name.values():
        for a in group:
            for b in group:
                if a.customer_email is None or b.customer_email is None:
                    union(a.customer_key, b.customer_key)
    roots = {k: find(k) for k in parent}
    sizes = Counter(roots.values())
    want = {k: (min(kk for kk in parent if roots[kk] == root), sizes[root]) for k, root in roots.items()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_approx_distinct_within_five_percent(spark, sf001):
    silver = read_source(spark, sf001, "silver_current")
    approx = {(r.year, r.month): (r.rows, r.distinct_emails) for r in sketches.approx_distinct_emails_by_month(silver).collect()}
    exact = (
        silver.where(F.col("order_date").isNotNull() & F.col("customer_email").isNotNull())
        .groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.lower(F.trim("customer_email"))).alias("d"))
        .collect()
    )
    assert len(approx) == len(exact)
    for r in exact:
        rows, est = approx[(r.y, r.m)]
        assert rows == r.n
        assert abs(est - r.d) <= 0.05 * r.d


def test_heavy_products_bounds(spark, sf001):
    landed = read_source(spark, sf001, "landed_lines")
    got = {r.product_name: r.est_lines for r in sketches.heavy_products(landed).collect()}
    names = [r[0] for r in landed.select(F.trim("product_name")).collect()]
    n = len(names)
    exact = Counter(x for x in names if x is not None)
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.005 * n


def test_order_value_quantiles_rank_bounds(spark, sf001):
    silver = read_source(spark, sf001, "silver_current")
    got = {r.year: r for r in sketches.order_value_quantiles(silver).collect()}
    orders = defaultdict(lambda: [None, None])
    for r in silver.where(F.col("sales_order_number").isNotNull()).collect():
        o = orders[r.sales_order_number]
        if None not in (r.quantity, r.unit_price, r.tax_amount):
            total = r.quantity * r.unit_price + r.tax_amount
            o[0] = total if o[0] is None else o[0] + total
        if r.order_date is not None:
            o[1] = r.order_date if o[1] is None else min(o[1], r.order_date)
    per_year = defaultdict(list)
    for total, first in orders.values():
        if total is not None and first is not None:
            per_year[first.year].append(total)
    assert set(got) == set(per_year)
    for year, totals in per_year.items():
        totals.sort()
        n = len(totals)
        assert got[year].orders == n
        for p, value in ((50, got[year].p50), (90, got[year].p90), (99, got[year].p99)):
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, t in enumerate(totals) if t == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_long_chains_of_linked_members_are_one_cluster(spark):
    # Made-up members: each name has a spelling without email, each email two neighbouring names.
    n = 400
    rows = [(f"n{i}", e) for i in range(n) for e in (None, f"e{i}@x.example", f"e{i + 1}@x.example")]
    members = spark.createDataFrame(
        [(k, *row) for k, row in enumerate(rows, 1)] + [(9999, "alone", "alone@x.example")],
        "customer_key int, customer_name string, customer_email string",
    )
    got = {(r.cluster_id, r.cluster_size) for r in identity_clusters(members).collect()}
    assert got == {(1, 3 * n), (9999, 1)}


def test_component_roots_ignore_direction_repeats_and_nulls(spark):
    links = [(5, 3), (3, 5), (3, 4), (9, 8), (7, 7), (None, 1), (4, 5)]
    roots = component_roots(spark.createDataFrame(links, "src long, dst long"))
    assert {tuple(r) for r in roots.collect()} == {(5, 3), (4, 3), (9, 8)}
    assert component_roots(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_a_busy_customer_is_looked_up_by_many_tasks(spark):
    settings = {"autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "20k",
                "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "adaptive.skewJoin.skewedPartitionFactor": "2"}
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        rows = spark.range(0, 100_000, 1, 8).select("id", F.when(F.col("id") % 10 > 0, "busy").otherwise(F.col("id").cast("string")).alias("name"))
        dim = spark.createDataFrame([(2, "busy"), (1, "busy"), (3, "10"), (4, None)], "key int, name string")
        found = lookup_key(rows, dim, [("name", "name")], "key")
        assert Counter(r.key for r in found.collect()) == {1: 90_000, 3: 1, None: 9_999}
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.{name}")
