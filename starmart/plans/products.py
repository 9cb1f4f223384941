"""Products over time: prices on offer, changes of pace and what will sell next."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import trim_spaces
from starmart.functions.text import utc_date
from starmart.operators.breaks import pace_changes
from starmart.operators.intervals import overlapping
from starmart.plans.landing import LOAD_INSTANT
from starmart.plans.silver import SILVER, load_silver
from starmart.session import stored
from starmart.sources.tables import TableStore, read_source


def above_lowest_price(silver: DataFrame) -> DataFrame:
    """Per product: its prices, its lines, those above the lowest price on offer that day, and what they cost in excess.

    A price is on offer from the first to the last day that a line has it.  Lines
    are summed by day and price first, so a product's offers meet its days, not
    its lines.
    """
    lines = silver.dropna(subset=["product_name", "order_date", "quantity", "unit_price"])
    daily = stored(
        lines.groupBy("product_name", "order_date", "unit_price").agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity")), "daily-prices"
    )
    offers = daily.groupBy("product_name", "unit_price").agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    days = daily.select("product_name", F.col("order_date").alias("first_day"), F.col("order_date").alias("last_day")).distinct()
    lowest = overlapping(days, offers, ["product_name"]).groupBy("product_name", F.col("left.first_day").alias("order_date"))
    priced = daily.join(lowest.agg(F.min("right.unit_price").alias("lowest")), ["product_name", "order_date"])
    excess = (F.col("quantity").cast("decimal(20,0)") * (F.col("unit_price") - F.col("lowest"))).cast("decimal(38,4)")
    per_price = priced.groupBy("product_name", "unit_price").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("unit_price") > F.col("lowest"), F.col("lines")).otherwise(0)).alias("above"), F.sum(excess).alias("excess")
    )
    return per_price.groupBy("product_name").agg(
        F.count("*").alias("price_count"),
        F.sum("lines").alias("line_count"),
        F.sum("above").alias("lines_above"),
        F.sum("excess").cast("decimal(38,4)").alias("overpaid_amount"),
    )


def sales_breaks(silver: DataFrame) -> DataFrame:
    """Each product's history cut where the pace of its sales changed for good, over the same days for all products."""
    rows = silver.select(trim_spaces("product_name").alias("product_name"), "order_date").dropna()
    first, last = rows.agg(F.min("order_date"), F.max("order_date")).first()
    if first is None:
        return rows.select("product_name", F.col("order_date").alias("period_start"), F.col("order_date").alias("period_end"), F.lit(0).cast("bigint").alias("line_count"))
    daily = rows.groupBy("product_name", F.date_diff("order_date", F.lit(first)).alias("day")).agg(F.count("*").alias("count"))
    # One element for each day of the calendar at most.
    series = daily.groupBy("product_name").agg(F.collect_list(F.struct("day", "count")).alias("series"))
    periods = series.select("product_name", F.inline(pace_changes(F.col("series"), (last - first).days + 1)))
    return periods.select(
        "product_name",
        F.date_add(F.lit(first), F.col("first_day")).alias("period_start"),
        F.date_add(F.lit(first), F.col("last_day")).alias("period_end"),
        F.col("total").alias("line_count"),
    )


# -- forecast ----------------------------------------------------------------

PERIOD_DAYS = 28
_PERIODS = 13  # a year of history
_WEIGHTS = [i / 20 for i in range(1, 21)]  # of the latest period; 1 repeats it


def _smoothed(periods: Column, weight: Column | float) -> Column:
    """Exponential smoothing of an array of sums, the oldest first."""
    return F.aggregate(periods, F.lit(None).cast("double"), lambda level, x: F.coalesce(level + (x - level) * weight, x))


def forecast_units(sales: DataFrame, end: datetime.date) -> DataFrame:
    """``(product_name, forecast)``: units of each product in the ``PERIOD_DAYS`` after ``end``.

    ``sales`` has ``product_name``, ``order_date`` and ``quantity``; rows after
    ``end`` are not looked at.  Sums of the last periods are smoothed, with the
    weight that would have forecast the latest three best over all products.
    """
    age = F.floor(F.date_diff(F.lit(end), "order_date") / PERIOD_DAYS)
    past = sales.where(F.col("order_date") <= F.lit(end))
    sums = [F.coalesce(F.sum(F.when(age == i, F.col("quantity"))), F.lit(0)).cast("double") for i in reversed(range(_PERIODS))]
    periods = stored(past.groupBy("product_name").agg(F.array(*sums).alias("periods")), "product-periods")

    def error(weight: float) -> Column:
        misses = [F.pow(_smoothed(F.slice("periods", 1, n), weight) - F.get("periods", F.lit(n)), F.lit(2)) for n in range(_PERIODS - 3, _PERIODS)]
        return F.sum(sum(misses[1:], misses[0]))

    errors = periods.agg(*[error(w) for w in _WEIGHTS]).first()
    best = min(range(len(_WEIGHTS)), key=lambda i: errors[i] or 0)
    return periods.select("product_name", _smoothed(F.col("periods"), _WEIGHTS[best]).alias("forecast"))


def forecast_with_test(silver: DataFrame, end: datetime.date) -> DataFrame:
    """Forecasts for the period after ``end``, beside one for the period before it and what was really sold then.

    Products without a row before the tested period are left out.
    """
    sales = silver.select("product_name", "order_date", "quantity").where(F.col("order_date") <= F.lit(end)).dropna(subset=["product_name"])
    before = end - datetime.timedelta(PERIOD_DAYS)
    sold = sales.where(F.col("order_date") > F.lit(before)).groupBy("product_name").agg(F.sum("quantity").alias("units_test"))
    tested = forecast_units(sales, before).withColumnRenamed("forecast", "forecast_test")
    return (
        tested.join(forecast_units(sales, end).withColumnRenamed("forecast", "forecast_next"), "product_name")
        .join(sold, "product_name", "left")
        .select("product_name", F.coalesce("units_test", F.lit(0)).alias("units_test"), "forecast_test", "forecast_next")
    )


# -- jobs ------------------------------------------------------------------


def forecast_product_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units that each product will sell in the four weeks after the latest landing."""
    landed, store = read_source(spark, source_dir, "landed_lines"), TableStore(spark)
    load_silver(store, landed, LOAD_INSTANT, initial=read_source(spark, source_dir, "silver_current"))
    end = landed.agg(utc_date(F.max("landed_at"))).first()[0] or datetime.date(1970, 1, 1)
    return forecast_with_test(store.read(*SILVER), end)


def sales_above_lowest_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines billed above the lowest price on offer, per product."""
    return above_lowest_price(read_source(spark, source_dir, "silver_current"))


def product_sales_breaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of steady sales of each product."""
    return sales_breaks(read_source(spark, source_dir, "silver_current"))
