"""Monthly product sales kept current from what each landing changes.

The report is a table of sums.  A landing that replaces an order line takes the
line's old values out of the sums and adds the new ones, perhaps in another month
or product.  These signed changes are summed before they reach the report, and
only the months that they touch are read and written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.clean import clean_order_lines
from starmart.operators.upsert import latest_per_key
from starmart.plans.landing import LINE_ID
from starmart.plans.silver import SILVER, replay_landings
from starmart.session import stored
from starmart.sources.schemas import ORDER_KEY
from starmart.sources.tables import TableStore, read_source

REPORT = ("gold", "monthly_product_sales")
GROUP = ["order_month", "product_name"]
FIGURES = ["line_count", "quantity", "sales_amount"]


def _month() -> Column:
    return F.trunc("order_date", "MM").alias("order_month")


def _sums() -> list[Column]:
    return [F.sum("line_count").alias("line_count"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").cast("decimal(38,4)").alias("sales_amount")]


def _amounts() -> list[Column]:
    """The figures of one silver row; a missing quantity or amount adds nothing."""
    return [
        F.lit(1).cast("bigint").alias("line_count"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("gross_amount", F.lit(0)).alias("sales_amount"),
    ]


def monthly_product_sales(silver: DataFrame) -> DataFrame:
    """Lines, units and sales per month and product, null being a value of both; no landing has changed them yet."""
    rows = silver.select(_month(), "product_name", *_amounts())
    return rows.groupBy(*GROUP).agg(*_sums()).withColumn("last_batch", F.lit(None).cast("bigint"))


def report_changes(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """By how much each landing moves each row of the report, given ``silver`` as it was before the first of them.

    A landing's last row of an order line replaces every row that silver has of
    it.  Resends that change no figure give no row.
    """
    landings = latest_per_key(clean_order_lines(landed, carry=LINE_ID), ["batch_id", *ORDER_KEY], LINE_ID[1:])
    landings = landings.select("batch_id", *ORDER_KEY, _month(), "product_name", *_amounts())
    before = silver.join(landings.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi").select(*ORDER_KEY, _month(), "product_name", *_amounts())
    before = before.groupBy(*ORDER_KEY, *GROUP).agg(*_sums())
    line = Window.partitionBy(*ORDER_KEY)
    landed_row = F.col("batch_id").isNotNull()
    replaced = F.when(landed_row, F.lead("batch_id").over(line.orderBy(F.col("batch_id").asc_nulls_first()))).otherwise(F.min("batch_id").over(line))
    copies = F.when(landed_row, F.greatest(F.sum(F.when(~landed_row, F.col("line_count"))).over(line), F.lit(1))).otherwise(1)
    versions = landings.unionByName(before, allowMissingColumns=True).select(
        *GROUP, "batch_id", replaced.alias("replaced"),
        *[(F.col(c) * copies.cast("decimal(10,0)" if c == "sales_amount" else "bigint")).alias(c) for c in FIGURES],
    )
    came = F.struct("batch_id", *FIGURES)
    went = F.struct(F.col("replaced").alias("batch_id"), *[(-F.col(c)).alias(c) for c in FIGURES])
    moved = versions.select(*GROUP, F.inline(F.array(came, went))).where("batch_id IS NOT NULL")
    return moved.groupBy("batch_id", *GROUP).agg(*_sums()).where(" OR ".join(f"{c} <> 0" for c in FIGURES))


def apply_changes(report: DataFrame, changes: DataFrame) -> DataFrame:
    """The report after ``changes``; rows without lines go, and ``last_batch`` is the latest landing that moved a row."""
    rows = report.unionByName(changes.withColumnRenamed("batch_id", "last_batch"))
    return rows.groupBy(*GROUP).agg(*_sums(), F.max("last_batch").alias("last_batch")).where("line_count > 0")


def start_report(store: TableStore, silver: DataFrame) -> None:
    """Build the report from all of silver: the first time, or after a run that stopped between its two writes."""
    store.overwrite(monthly_product_sales(silver), *REPORT)


def load_landings(store: TableStore, landed: DataFrame, silver: DataFrame | None = None) -> None:
    """Merge landings into silver and bring the report up to date, in the months that they touch alone.

    ``landed`` holds one landing or several; the tables are the same as after
    loading them one by one.  ``silver`` is the current table where the store
    doesn't hold it yet.
    """
    changes = stored(report_changes(store.read_or(*SILVER, silver), landed), "report-changes")
    replay_landings(store, landed, initial=silver)
    store.merge(changes, apply_changes, F.date_format("order_month", "yyyy-MM"), *REPORT)


def keep_sales_report_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start from the report over the current silver table, then load every landing."""
    silver, store = read_source(spark, source_dir, "silver_current"), TableStore(spark)
    start_report(store, silver)
    load_landings(store, read_source(spark, source_dir, "landed_lines"), silver)
    return store.read(*REPORT)
