"""Load scenarios: merge, create-if-absent, key validation, publish modes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from starmart.operators.upsert import latest_per_key, merge_upsert, order_range
from starmart.sources import schemas
from starmart.sources.tables import TableStore

LATER = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_only_the_sources_keys_are_grouped(spark):
    target = spark.range(10_000).selectExpr("id AS key", "0 AS value")
    merged = merge_upsert(target, spark.createDataFrame([(5, 1), (10_000, 2)], "key long, value int"), ["key"])
    assert sorted(map(tuple, merged.collect())) == sorted([(i, int(i == 5)) for i in range(10_000)] + [(10_000, 2)])
    assert "LeftSemi" in merged._jdf.queryExecution().executedPlan().toString()


def test_a_table_is_replaced_at_once_or_not_at_all(spark):
    store = TableStore(spark)
    store.overwrite(spark.range(3), "gold", "numbers")
    before = store.read("gold", "numbers")
    broken = before.select(F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("id").cast("string")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.overwrite(broken, "gold", "numbers")
    assert sorted(r.id for r in store.read("gold", "numbers").collect()) == [0, 1, 2]
    store.overwrite(before.selectExpr("id + 1 AS id", "'new' AS note"), "gold", "numbers")
    assert {tuple(r) for r in store.read("gold", "numbers").collect()} == {(1, "new"), (2, "new"), (3, "new")}
    assert before.count() == 3  # who still reads the earlier version is not disturbed
    store.overwrite(store.read("gold", "numbers").limit(0), "gold", "numbers")
    assert store.read("gold", "numbers").columns == ["id", "note"] and store.row_count("gold", "numbers") == 0
    store.close()
    assert not store.exists("gold", "numbers") and not os.listdir(f"{store.root}/gold.db/numbers")


@pytest.mark.parametrize("keys", [(), schemas.ORDER_KEY])
def test_merge_rewrites_only_the_touched_order_ranges(spark, keys):
    def lines(*orders):
        return spark.createDataFrame(orders, "sales_order_number string, line_number int, quantity int")

    store = TableStore(spark)
    start = lines(("SO1000001", 1, 1), ("SO2000001", 1, 1), ("SO2000001", 1, 2), ("odd", 1, 1), (None, 1, 1), (None, 1, 1))
    store.overwrite(start, "silver", "lines")
    expected = start
    files = []
    for source in (lines(("SO1000001", 1, 5)), lines(("SO1000001", 1, 6), ("SO1000002", 1, 1)), lines(("SO3000001", 1, 7)), start.limit(0), lines(("odd", 1, 9))):
        store.merge(source, merge_upsert, order_range(), "silver", "lines", keys=keys)
        expected = merge_upsert(expected, source)
        assert rows(store.read("silver", "lines")) == rows(expected)
        root = f"{store.root}/silver.db/lines"
        files.append({os.path.join(at, f) for at, _, names in os.walk(root) for f in names if "_part=" in at and f.endswith(".parquet")})
    ranges = [{f.split("_part=part-")[1].split("/")[0] for f in after - before} for before, after in zip([set(), *files], files)]
    assert ranges == [{"", "SO1", "SO2"}, {"SO1"}, {"SO3"}, set(), {""}]
    assert all(before <= after for before, after in zip(files, files[1:]))
    store.close()
    assert not [f for _, _, names in os.walk(f"{store.root}/silver.db") for f in names if f.endswith(".parquet")]


def test_an_upsert_shuffles_its_source_once(spark):
    lines = spark.range(90).selectExpr("concat(' SO', id % 40) sales_order_number", "1 line_number", "id quantity", "id batch_id")
    lines = lines.withColumn("sales_order_number", F.trim("sales_order_number"))
    target = spark.range(20).selectExpr("concat('SO', id) sales_order_number", "1 line_number", "-1L quantity")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_upsert(target, latest_per_key(lines, order_by=["batch_id"]))
        got = {r.sales_order_number: r.quantity for r in merged.collect()}
        plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == {f"SO{i}": i + 80 if i < 10 else i + 40 for i in range(40)}
    # The plan shows what a shuffle reads only where it isn't used again.
    assert plan.count("partial_max") == 1
