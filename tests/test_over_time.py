"""Operators on periods, versions, sketches and similar texts against plain Python, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.asof import known_at
from starmart.operators.breaks import steady_periods
from starmart.operators.intervals import overlapping
from starmart.operators.similar_text import similar_pairs
from starmart.operators.sketches import daily_members, members_between
from starmart.plans import current_report, customers, products
from starmart.sources.tables import TableStore

DAY = dt.date(2023, 1, 1)


def day(n):
    return DAY + dt.timedelta(n)


@pytest.fixture()
def many_ranges(spark):
    """Even small tables are cut into several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_known_at_matches_search(spark, many_ranges):
    rng = random.Random(1)
    # One key has most rows, so its rows fill several ranges.
    keys = ["hot"] * 8 + ["a", "b", None, "never"]
    rows = [(i % 300, rng.choice(keys), rng.choice([None, *map(day, range(40))]), i) for i in range(900)]
    facts = [(rng.choice(keys[:-1]), rng.choice([None, *map(day, range(5, 40))]), i) for i in range(60)]
    left = spark.createDataFrame(rows, "row int, k string, at date, range int")
    right = spark.createDataFrame(facts, "k string, since date, v int").selectExpr("k", "since", "struct(since, v) AS latest")
    got = [tuple(r[:4]) + (r.latest and r.latest.v,) for r in known_at(left, right, "k", "at", "since", "latest").collect()]
    want = []
    for row in rows:
        known = [(s, v) for k, s, v in facts if None not in (row[1], row[2], s) and k == row[1] and s <= row[2]]
        want.append((*row, max(known)[1] if known else None))
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(want, key=key)


def test_overlapping_periods_once(spark):
    rng = random.Random(2)

    def periods(n):
        out = []
        for i in range(n):
            first = rng.randrange(300)
            out.append((rng.choice(["x", "y", None]), day(first), None if i == 5 else day(first + rng.choice([-1, 0, 3, 40, 200])), i))
        return out

    a, b = periods(60), periods(50)
    frames = [spark.createDataFrame(x, "k string, first_day date, last_day date, id int") for x in (a, b)]
    found = overlapping(*frames, ["k"], days=16)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    want = [
        (x[3], y[3]) for x in a for y in b
        if x[0] and x[0] == y[0] and x[2] and y[2] and x[1] <= x[2] and y[1] <= y[2] and max(x[1], y[1]) <= min(x[2], y[2])
    ]
    assert sorted((r.left.id, r.right.id) for r in found.collect()) == sorted(want)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_texts_match_all_pairs(spark, edits):
    rng = random.Random(edits)
    texts = {"", "a", "b", "ab", "é", "éa", "𝄞a", "abc"}
    for _ in range(25):
        base = "".join(rng.choices("abcé𝄞 ", k=rng.randrange(1, 14)))
        texts.add(base)
        for _ in range(3):
            at = rng.randrange(len(base))
            base = rng.choice([base[:at] + base[at + 1 :], base[:at] + rng.choice("aé𝄞") + base[at:], base[:at] + "c" + base[at + 1 :]]) or "a"
            texts.add(base)
    frame = spark.createDataFrame([(t, len(t)) for t in [None, *texts] if t is not None] + [(None, 0)], "t string, key int")
    got = {(frozenset((r.left.t, r.right.t)), r.edits) for r in similar_pairs(frame, "t", edits).collect()}
    want = {(frozenset((a, b)), d) for a in texts for b in texts if a < b and a and (d := distance(a, b)) <= edits}
    assert got == want


def test_members_of_any_span(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *map(day, range(0, 100, 3))]), rng.choice([None, *map(str, range(400))])) for _ in range(3000)]
    daily = daily_members(spark.createDataFrame(rows, "d date, m string"), "d", "m")
    spans = [(day(a), day(a + n)) for a in range(-3, 100, 7) for n in (0, 1, 2, 30, 99)]
    got = members_between(daily, spark.createDataFrame(spans, "a date, b date"), "a", "b").collect()
    assert len(got) == len(spans)
    for r in got:
        exact = len({m for d, m in rows if d and m and r.a <= d <= r.b})
        assert abs(r.members - exact) <= math.ceil(exact * 0.05)


def worth(counts, cuts, penalty):
    total = 0
    for a, b in zip(cuts, cuts[1:]):
        s = sum(counts[a:b])
        total += s * math.log(s / (b - a)) if s else 0
    return total - penalty * (len(cuts) - 2)


def best_worth(counts, penalty):
    """Every cut between any two days, nothing left out."""
    best = [penalty]
    for end in range(1, len(counts) + 1):
        options = []
        for start in range(end):
            s = sum(counts[start:end])
            options.append(best[start] + (s * math.log(s / (end - start)) if s else 0) - penalty)
        best.append(max(options))
    return best[-1]


def test_periods_are_the_best():
    rng = random.Random(4)
    for trial in range(60):
        n = rng.randrange(1, 60)
        pace = [rng.choice([0, 0.1, 1, 6]) for _ in range(4)]
        counts = [round(rng.expovariate(1) * pace[i * 4 // n]) for i in range(n)]
        days = [i for i, c in enumerate(counts) if c]
        penalty = 1.5 * math.log(n) if trial % 2 else 0.3
        periods = steady_periods(days, [counts[i] for i in days], n, penalty)
        assert periods[0][0] == 0 and periods[-1][1] == n - 1 and all(a[1] + 1 == b[0] for a, b in zip(periods, periods[1:]))
        assert all(s == sum(counts[a : b + 1]) for a, b, s in periods)
        assert worth(counts, [p[0] for p in periods] + [n], penalty) == pytest.approx(best_worth(counts, penalty), abs=1e-9)


def test_breaks_of_products(spark):
    rows = [(" Bell ", day(i)) for i in range(60)] + [("Bell", day(i)) for i in range(60, 120) for _ in range(9)] + [("Lamp", day(5)), (None, day(500)), ("Lamp", None)]
    found = {tuple(r) for r in products.sales_breaks(spark.createDataFrame(rows, "product_name string, order_date date")).collect()}
    assert found == {("Bell", day(0), day(59), 60), ("Bell", day(60), day(119), 540), ("Lamp", day(0), day(119), 1)}


LANDED = (
    "batch_id long, landed_at timestamp, file_name string, row_in_file int, sales_order_number string, line_number int, order_date_raw string, "
    "customer_name string, customer_email string, product_name string, quantity int, unit_price decimal(18,4), tax_amount decimal(18,4)"
)
SILVER_SCHEMA = (
    "sales_order_number string, line_number int, customer_name string, customer_email string, product_name string, quantity int, "
    "unit_price decimal(18,4), tax_amount decimal(18,4), order_date date, gross_amount decimal(30,4), etl_loaded_at timestamp"
)


def landings(n, seed):
    """Orders that come again and again, with other products, months and amounts."""
    rng = random.Random(seed)
    rows = []
    for batch in range(1, n + 1):
        for i in range(rng.randrange(1, 12)):
            order = rng.choice([None, *[f"SO{k}" for k in range(25)]])
            date = rng.choice(["2023-02-30", "2023-01-05", "2023-01-20", "2023-02-03"] + (["2023-03-01"] if batch > 2 else []))
            name = rng.choice([None, " ", "Kim", "kim", "Lee " + "x" * 250, f"New {batch}"])
            rows.append((
                batch, dt.datetime(2023, 1, 1) + dt.timedelta(batch), "f", i, order, rng.choice([1, 2]), date, name,
                rng.choice([None, "K@x.example", "l@x.example"]), rng.choice([None, "Bell", "bell", "Lamp"]), rng.choice([None, 1, 2, -1]), Decimal(rng.choice([1, 5])), None,
            ))
    return rows


def as_rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_customer_keys_never_move(spark, many_ranges):
    dimension = spark.createDataFrame([(3, "Kim", "k@x.example"), (7, "", "l@x.example")], "customer_key long, customer_name string, customer_email string")
    facts = spark.createDataFrame([(12,), (None,)], "customer_key long")
    rows = landings(30, 6)
    landed = spark.createDataFrame(rows, LANDED)
    one_by_one, together = TableStore(spark), TableStore(spark)
    seen = {3: ("Kim", "k@x.example"), 7: ("", "l@x.example")}
    for batch in range(0, 30, 6):
        part = landed.where(F.col("batch_id").between(batch + 1, batch + 6)).repartition(batch + 1)
        customers.register_customers(one_by_one, part, facts, dimension)
        now = {r.customer_key: (r.customer_name, r.customer_email) for r in one_by_one.read(*customers.CUSTOMERS).collect()}
        assert seen.items() <= now.items()
        seen = now
    customers.register_customers(together, landed, facts, dimension)
    assert as_rows(one_by_one.read(*customers.CUSTOMERS)) == as_rows(together.read(*customers.CUSTOMERS))
    # By definition: batch after batch, names and emails in order.
    want, key = {("Kim", "k@x.example"): 3, ("", "l@x.example"): 7}, 12
    for batch in range(1, 31):
        pairs = {((r[7] or "").strip(" ")[:200], (r[8] or "").lower()) for r in rows if r[0] == batch and r[4]}
        for pair in sorted(pairs - {("", "")}):
            if pair not in want:
                want[pair] = key = key + 1
    assert {(n or "", e or ""): k for k, (n, e) in seen.items()} == want


def test_forecast_looks_back_only_and_beats_repetition(spark):
    rng = random.Random(7)
    end = day(400)
    # Steady sales with noise: repeating the latest four weeks repeats their noise.
    rows = [(f"P{p}", day(i), rng.choice([0, 0, 0, 9])) for p in range(20) for i in range(0, 401, 2)]
    rows += [("New", day(399), 5), (None, day(3), 1), ("P0", None, 1), ("Void", day(3), None)]
    schema = "product_name string, order_date date, quantity int"
    got = {r.product_name: r for r in products.forecast_with_test(spark.createDataFrame(rows, schema), end).collect()}
    assert set(got) == {f"P{p}" for p in range(20)} | {"Void"}

    def units(name, since, until):
        return sum(q or 0 for p, d, q in rows if p == name and d and day(since) < d <= day(until))

    assert all(r.units_test == units(p, 372, 400) for p, r in got.items())
    assert sum((r.forecast_test - r.units_test) ** 2 for r in got.values()) < sum((units(p, 344, 372) - r.units_test) ** 2 for p, r in got.items())
    later = [(p, d, 1000 if d and d > day(372) else q) for p, d, q in rows]
    again = {r.product_name: r for r in products.forecast_with_test(spark.createDataFrame(later, schema), end).collect()}
    assert all(again[p].forecast_test == r.forecast_test for p, r in got.items()) and again["P1"].forecast_next > got["P1"].forecast_next


def test_misspelt_names(spark):
    counts = {"kim lee": 3, "kim leee": 3, "kin lee": 1, "kimlé": 2, "josé": 1, "jose\u0301": 1, "ab": 1, "x": 2, "harrowgate": 9}
    names = [n for n, c in counts.items() for _ in range(c)] + ["HARROWGATT ", None, "", "  "]
    counts["harrowgatt"] = 1
    landed = spark.createDataFrame([(n.title() + " " if n and i % 2 else n,) for i, n in enumerate(names)], "customer_name string")
    got = {tuple(r) for r in customers.misspelt_names(landed).collect()}
    want = set()
    for a in counts:
        for b in counts:
            if a != b and (-counts[a], a) < (-counts[b], b) and (d := distance(a, b)) <= 2:
                want.add((a, b, d, counts[a], counts[b]))
    assert got == want


def test_jobs_without_rows(spark, tmp_path):
    for name, schema in (("silver_current", SILVER_SCHEMA), ("landed_lines", LANDED), ("wh_dim_customer", "customer_key long, customer_name string, customer_email string"), ("wh_fact_sales", "customer_key long")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = [
        current_report.keep_sales_report_current_job, customers.keep_customer_keys_job, customers.fact_sales_with_name_history_job,
        customers.misspelt_customer_names_job, customers.distinct_customers_any_period_job, products.sales_above_lowest_price_job,
        products.product_sales_breaks_job, products.forecast_product_units_job,
    ]
    for job in jobs:
        assert job(spark, str(tmp_path)).collect() == []
