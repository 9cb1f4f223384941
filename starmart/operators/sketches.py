"""Approximate aggregates for dashboards: distinct counts, quantiles, heavy hitters.

All three are mergeable partial aggregates, so Spark computes them per task
before the shuffle and a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import normalize_email, trim_spaces


def approx_distinct_emails_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order (year, month): exact row count and a HyperLogLog++ estimate of
    distinct normalized emails (relative standard deviation ``rsd``)."""
    rows = silver.where(F.col("order_date").isNotNull() & F.col("customer_email").isNotNull())
    return rows.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(normalize_email("customer_email"), rsd).alias("distinct_emails"),
    )


def order_value_quantiles(
    silver: DataFrame, percentiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of exact order totals per order year.

    An order's total sums quantity*price + tax over its lines (null line totals
    skipped); its year is that of its earliest order date.  The percentile
    sketch returns actual totals with rank error at most n/``accuracy``.
    """
    rows = silver.where(F.col("sales_order_number").isNotNull())
    orders = rows.groupBy("sales_order_number").agg(
        F.sum(F.col("quantity") * F.col("unit_price") + F.col("tax_amount")).alias("total"),
        F.min("order_date").alias("first_date"),
    )
    dated = orders.where(F.col("total").isNotNull() & F.col("first_date").isNotNull())
    q = F.percentile_approx(F.col("total").cast("decimal(38,4)"), list(percentiles), accuracy)
    per_year = dated.groupBy(F.year("first_date").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    names = [f"p{round(p * 100)}" for p in percentiles]
    return per_year.select(
        "year", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_products(landed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all landed lines (nulls count in the
    total but are never reported).

    Counts are combined map-side per task, so only one partial count per
    product and task crosses the network; the reported counts are exact,
    which is within any error bound a sketch would be given.
    """
    names = landed.select(trim_spaces("product_name").alias("product_name"))
    per_name = names.groupBy("product_name").agg(F.count(F.lit(1)).alias("est_lines"))
    total = per_name.agg(F.sum("est_lines")).scalar()
    return per_name.where(
        F.col("product_name").isNotNull() & (F.col("est_lines") >= F.lit(share) * total)
    ).select("product_name", "est_lines")


# -- distinct members over any span of days ---------------------------------

_SKETCH_SIZE = 14  # log2 of a sketch's registers: a standard error of 0.8 %
_LEVELS = 16  # blocks of 1, 2, 4 ... days, the longest of 90 years


def daily_members(rows: DataFrame, day: str, member: str) -> DataFrame:
    """``(day, members)``: one mergeable sketch of the distinct members of each day, nulls left out."""
    present = rows.where(F.col(day).isNotNull() & F.col(member).isNotNull())
    return present.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(member, F.lit(_SKETCH_SIZE)).alias("members"))


def members_between(daily: DataFrame, spans: DataFrame, first: str, last: str) -> DataFrame:
    """``spans`` with ``members``, an estimate of the distinct members from day ``first`` to day ``last``.

    ``daily`` are sketches by ``daily_members``.  They are merged into blocks of
    1, 2, 4 ... days, and a span takes at most two blocks of each length, however
    long it is.  Spans must be distinct; those without any member count 0.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level")
    width = F.pow(F.lit(2), F.col("level"))
    blocks = daily.select(F.unix_date("day").alias("number"), "members", level)
    blocks = blocks.groupBy("level", F.floor(F.col("number") / width).alias("block")).agg(F.hll_union_agg("members").alias("members"))
    # The blocks that lie whole in the span: from the first one, up to one before the second.
    start, stop = F.ceil(F.unix_date(first) / width), F.floor((F.unix_date(last) + 1) / width)
    edges = spans.select(first, last, level).select(first, last, "level", start.alias("start"), stop.alias("stop")).where("start < stop")
    # One at an odd place has no partner to form a block of the next level with.
    alone = F.array(F.when(F.col("start") % 2 != 0, F.col("start")), F.when(F.col("stop") % 2 != 0, F.col("stop") - 1))
    parts = edges.select(first, last, "level", F.explode(F.array_compact(alone)).alias("block"))
    found = parts.join(blocks, ["level", "block"]).groupBy(first, last).agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"))
    return spans.join(found, [first, last], "left").fillna(0, ["members"])
