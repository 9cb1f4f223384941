"""Event streams in pieces of several sizes, with restarts, against plain Python over all made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starmart.streaming import event_stream

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = dt.datetime(2024, 3, 10, 1)  # clocks change on this day in New York
MINUTE = dt.timedelta(minutes=1)


def made_events():
    rng = random.Random(1)
    rows, at = [], START
    for i in range(400):
        at += MINUTE * rng.choice([0, 1, 1, 5, 30]) + dt.timedelta(microseconds=rng.choice([0, 0, 1]))
        rows.append((i, at, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["click", "purchase", "Purchase", None])))
    # Gaps of exactly half an hour and of a microsecond more.
    rows += [(900 + i, at + MINUTE * 30 * (i + 1) + dt.timedelta(microseconds=i // 2), 7, "purchase") for i in range(4)]
    return rows + [rows[5], (999, None, 1, "click")]


def in_pieces(spark, folder, rows, cuts):
    """Write rows in order of time, one piece after the other; yield after each."""
    rows = sorted(rows, key=lambda r: r[1] or START)
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], SCHEMA).repartition(2).write.mode("append").parquet(folder)
        yield


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("cuts", [[], [100, 101, 250, 400]], ids=["at once", "five restarts"])
def test_visits(spark, tmp_path, zone, cuts):
    rows = made_events()
    for _ in in_pieces(spark, f"{tmp_path}/in", rows, cuts):
        event_stream.run_visits(spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/state")
    want = []
    for user in (1, 2, 3, 7):
        visit = None
        for _, ts, _, kind in sorted((r for r in rows if r[1] and r[2] == user), key=lambda r: r[1]):
            if visit is None or ts - visit[2] > 30 * MINUTE:
                want.append(visit := [user, ts, ts, 0, 0])
            visit[2:] = ts, visit[3] + 1, visit[4] + (kind == "purchase")
    found = event_stream.read_visits(spark, f"{tmp_path}/out", f"{tmp_path}/state")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want))
    # Only visits that can still go on are kept.
    assert spark.read.format("statestore").load(f"{tmp_path}/state").count() <= 2


@pytest.mark.parametrize("ahead", ["click", "purchase", None])
def test_purchases_after_clicks(spark, tmp_path, ahead):
    rows = made_events()
    sides = {kind: [r for r in rows if r[3] == kind] for kind in ("click", "purchase")}
    pieces = {kind: in_pieces(spark, f"{tmp_path}/{kind}", side, [40, 41, 80]) for kind, side in sides.items()}
    if ahead:
        next(pieces[ahead])
        next(pieces[ahead])
        next(pieces["click" if ahead == "purchase" else "purchase"])
    while True:
        more = [next(p, "end") for p in pieces.values()]
        event_stream.run_purchases_after_clicks(
            *[spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/{kind}") for kind in pieces], f"{tmp_path}/out", f"{tmp_path}/state", hours=2
        )
        if more == ["end", "end"]:
            break
    want = [
        (c[2], c[0], c[1], p[0], p[1]) for c in sides["click"] for p in sides["purchase"]
        if c[1] and c[2] and c[2] == p[2] and dt.timedelta(0) <= p[1] - c[1] <= dt.timedelta(hours=2)
    ]
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect())) == sorted(want)
    kept = spark.read.format("statestore").option("joinSide", "left").load(f"{tmp_path}/state").count()
    assert kept < len(sides["click"]) / 2


def test_few_events(spark, tmp_path):
    for name, rows in (("one", [(1, START, 5, "click")]), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/in")
        events = spark.readStream.schema(SCHEMA).parquet(f"{folder}/in")
        event_stream.run_visits(events, f"{folder}/visits", f"{folder}/a")
        assert [tuple(r) for r in event_stream.read_visits(spark, f"{folder}/visits", f"{folder}/a").collect()] == [(5, START, START, 1, 0)] * len(rows)
        event_stream.run_purchases_after_clicks(events, events, f"{folder}/matches", f"{folder}/b")
        found = spark.read.schema(event_stream.MATCHES_SCHEMA).parquet(f"{folder}/matches").collect()
        assert len(found) == len(rows)  # both streams are the same events here, so each matches itself
