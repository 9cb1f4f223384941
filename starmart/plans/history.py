"""What changed over the landings: silver's changes, restated sales and customers' earlier names.

The state of silver after any landing follows from one timeline per order line:
the rows that it began with, then the winning row of each landing that holds
it.  No intermediate silver table is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.clean import clean_order_lines
from starmart.operators.upsert import latest_per_key, merge_upsert, order_range
from starmart.plans.landing import LINE_ID
from starmart.plans.silver import SILVER, replay_landings
from starmart.session import stored
from starmart.sources.schemas import ORDER_KEY, SILVER_COLUMNS
from starmart.sources.tables import TableStore, read_source

CHANGES = ("silver", "order_changes")
WITHDRAWN = ("silver", "withdrawn_lines")
_VALUES = [c for c in SILVER_COLUMNS if c not in (*ORDER_KEY, "etl_loaded_at")]
_TOTAL = "decimal(38,4)"


def silver_changes(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """Order lines that each landing really inserts into or changes in ``silver``.

    A resend with the same values changes nothing and gives no row.
    ``sales_change`` is how far the line's amount moved, over all its rows if
    silver repeats it.
    """
    values = F.struct(*_VALUES)
    landings = latest_per_key(clean_order_lines(landed, carry=LINE_ID), ["batch_id", *ORDER_KEY], LINE_ID[1:])
    landings = landings.select("batch_id", *ORDER_KEY, values.alias("low"), values.alias("high"), F.lit(0).alias("copies"), "gross_amount")
    # A landed row differs from some of the first rows exactly if it isn't both their least and their greatest.
    first = silver.dropna(subset=ORDER_KEY).groupBy(*ORDER_KEY).agg(
        F.min(values).alias("low"), F.max(values).alias("high"), F.count("*").alias("copies"), F.sum("gross_amount").alias("gross_amount")
    )
    line = Window.partitionBy(*ORDER_KEY)
    order = line.orderBy(F.col("batch_id").asc_nulls_first())
    copies = F.greatest(F.max("copies").over(line), F.lit(1)).cast("decimal(10,0)")
    total = F.coalesce(F.when(F.col("batch_id").isNull(), F.col("gross_amount")).otherwise(F.col("gross_amount") * F.col("rows")), F.lit(0))
    timeline = (
        landings.unionByName(first, allowMissingColumns=True)
        .withColumn("rows", copies)
        .withColumn("total", total.cast(_TOTAL))
        .select("*", *[F.lag(c).over(order).alias(f"old_{c}") for c in ("low", "high", "total")])
    )
    changed = ~(F.col("low").eqNullSafe(F.col("old_low")) & F.col("high").eqNullSafe(F.col("old_high")))
    return timeline.where(F.col("batch_id").isNotNull() & changed).select(
        "batch_id",
        *ORDER_KEY,
        F.when(F.col("old_low").isNull(), "insert").otherwise("update").alias("change_type"),
        (F.col("total") - F.coalesce("old_total", F.lit(0))).cast(_TOTAL).alias("sales_change"),
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month_number: Column) -> Column:
    return F.make_date(F.floor(month_number / 12).cast("int"), month_number % 12 + 1, F.lit(1))


def restated_sales(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """Sales of each order month as silver stood at the end of each month with landings.

    Every version of an order line adds its amount in the month that it came
    and takes it away in the month that replaced it.  These movements are few
    once they are summed by month, and only then carried on to later months.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))  # in UTC, whatever the session's zone
    landed = landed.withColumn("month", _month_number(day))
    versions = latest_per_key(clean_order_lines(landed, carry=["month", *LINE_ID]), ["month", *ORDER_KEY], LINE_ID)
    order_month = _month_number(F.col("order_date")).alias("order_month")
    versions = versions.select(
        "month", *ORDER_KEY, order_month, F.lit(0).alias("lines"), F.col("gross_amount").isNotNull().cast("long").alias("priced"), "gross_amount"
    )
    first = silver.groupBy(*ORDER_KEY, order_month).agg(
        F.count("*").alias("lines"), F.count("gross_amount").alias("priced"), F.sum("gross_amount").alias("gross_amount")
    )
    line = Window.partitionBy(*ORDER_KEY)
    later = line.orderBy("month").rangeBetween(1, Window.unboundedFollowing)
    # A landed row replaces every row that silver has of its line.
    copies = F.when(F.col("month") > 0, F.greatest(F.sum("lines").over(line), F.lit(1))).otherwise(1)
    versions = (
        versions.unionByName(first.withColumn("month", F.lit(0)))
        .select("*", F.min("month").over(later).alias("replaced"), copies.alias("copies"))
        .select(
            "order_month", "month", "replaced",
            F.when(F.col("month") > 0, F.col("copies")).otherwise(F.col("lines")).alias("lines"),
            (F.col("priced") * F.col("copies")).alias("priced"),
            (F.col("gross_amount") * F.col("copies").cast("decimal(10,0)")).cast(_TOTAL).alias("sales"),
        )
    )
    figures = ("lines", "priced", "sales")
    came = F.struct("month", *figures)
    went = F.struct(F.col("replaced").alias("month"), *[(-F.col(c)).alias(c) for c in figures])
    sums = [F.sum(c).alias(c) for c in figures]
    moved = versions.select("order_month", F.inline(F.array(came, went))).where("month IS NOT NULL").groupBy("month", "order_month").agg(*sums)

    months = landed.select(F.col("month").alias("as_of")).distinct()
    start, end = months.agg(F.coalesce(F.min("as_of"), F.lit(0)), F.coalesce(F.max("as_of"), F.lit(0))).first()
    since = F.greatest("month", F.lit(start))
    carried = moved.select("*", F.explode(F.sequence(since, F.lit(end))).alias("as_of"))
    return (
        carried.join(months, "as_of", "left_semi").groupBy("as_of", "order_month").agg(*sums).where("lines > 0")
        .select(
            _first_day(F.col("as_of")).alias("as_of_month"),
            _first_day(F.col("order_month")).alias("order_month"),
            F.col("lines").alias("line_count"),
            F.when(F.col("priced") > 0, F.col("sales")).cast(_TOTAL).alias("sales_amount"),
        )
    )


def customer_names(landed: DataFrame) -> DataFrame:
    """Each name that an email address has carried over the landings, and from when to when.

    A landing counts with its last row of the email.  Landings without the
    email end nothing; a name that returns is a new version.
    """
    rows = clean_order_lines(landed, carry=[*LINE_ID, "landed_at"]).dropna(subset=[*ORDER_KEY, "customer_email", "customer_name"])
    # One row for each landing of an email, however many orders it placed.
    last = rows.groupBy("customer_email", "batch_id").agg(F.max(F.struct("file_name", "row_in_file", "customer_name", "landed_at")).alias("last"))
    order = Window.partitionBy("customer_email").orderBy("batch_id")
    begun = (
        last.select("customer_email", "batch_id", "last.customer_name", F.col("last.landed_at").alias("valid_from"))
        .withColumn("earlier", F.lag("customer_name").over(order))
        .where(~F.col("customer_name").eqNullSafe(F.col("earlier")))
    )
    valid_to = F.lead("valid_from").over(order)
    return begun.select(
        "customer_email", F.row_number().over(order).alias("version"), "customer_name", "valid_from", valid_to.alias("valid_to"),
        F.lead("batch_id").over(order).isNull().alias("is_current"),
    )


# -- taking a landing back ---------------------------------------------------


def lines_without_landing(first: DataFrame, landed: DataFrame, batch_id: int) -> DataFrame:
    """Order lines that landing ``batch_id`` wrote last, each with the rows that it would have without it.

    ``first`` is silver before all landings.  ``row`` is null for a line that
    nothing else brought; a line that silver repeats has several rows.
    """
    lines = clean_order_lines(landed, F.col("landed_at"), carry=LINE_ID).dropna(subset=ORDER_KEY)
    written = lines.groupBy(*ORDER_KEY).agg(F.max("batch_id").alias("last")).where(F.col("last") == batch_id).select(*ORDER_KEY)
    written = stored(written, "withdrawn")
    earlier = lines.where(F.col("batch_id") < batch_id).join(written, ORDER_KEY, "left_semi")
    source = latest_per_key(earlier, ORDER_KEY, LINE_ID).select(*SILVER_COLUMNS)
    rows = merge_upsert(first.join(written, ORDER_KEY, "left_semi").select(*SILVER_COLUMNS), source)
    return written.join(rows.select(*ORDER_KEY, F.struct(*SILVER_COLUMNS).alias("row")), ORDER_KEY, "left")


def withdraw_landing(store: TableStore, first: DataFrame, landed: DataFrame, batch_id: int) -> None:
    """Make silver what it would be had landing ``batch_id`` never come, and list the order lines that this touches.

    Only the ranges of orders that the landing touched are read and written.
    Doing it again changes nothing.
    """
    changed = stored(lines_without_landing(first, landed, batch_id), "without-landing")

    def restored(silver: DataFrame, rows: DataFrame) -> DataFrame:
        kept = silver.join(rows.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_anti")
        return kept.select(*SILVER_COLUMNS).unionByName(rows.where("row IS NOT NULL").select("row.*"))

    outcome = F.when(F.col("row").isNull(), "removed").otherwise("restored")
    store.overwrite(changed.select(*ORDER_KEY, outcome.alias("outcome")).distinct(), *WITHDRAWN)
    store.merge(changed, restored, order_range(), *SILVER)


# -- jobs ------------------------------------------------------------------


def _tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "silver_current"), read_source(spark, source_dir, "landed_lines")


def silver_change_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every landing into silver and write what each changed to a table of its own."""
    silver, landed = _tables(spark, source_dir)
    store = TableStore(spark)
    changes = silver_changes(silver, landed)
    replay_landings(store, landed, initial=silver)
    store.overwrite(changes, *CHANGES)
    return store.read(*CHANGES)


def withdraw_landing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver after all landings, with the largest one but the last taken back; the earliest on a tie."""
    silver, landed = _tables(spark, source_dir)
    store = TableStore(spark)
    replay_landings(store, landed, initial=silver)
    sizes = landed.groupBy("batch_id").count().where(F.col("batch_id") < landed.agg(F.max("batch_id")).scalar())
    if largest := sizes.orderBy(F.desc("count"), "batch_id").first():
        withdraw_landing(store, silver, landed, largest["batch_id"])
    return store.read(*SILVER)


def sales_restatement_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late lines and corrections moved each month's sales, month by month."""
    return restated_sales(*_tables(spark, source_dir))


def build_customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with the names that each email has had."""
    return customer_names(read_source(spark, source_dir, "landed_lines"))
