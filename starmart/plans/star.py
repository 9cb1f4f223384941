"""Silver to star schema: dimensions, fact and the post-build checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import dim_customer, dim_date, dim_product
from starmart.operators.facts import fact_sales, missing_key_condition, missing_key_count, missing_key_rows
from starmart.sources.tables import TableStore, read_source


@dataclass
class Star:
    """The gold tables of one refresh; a dimension that wasn't asked for is None."""

    dim_customer: DataFrame | None
    dim_product: DataFrame | None
    dim_date: DataFrame
    fact: DataFrame


def build_star(
    silver: DataFrame, partitions: int | None = None, customers: bool = True, products: bool = True
) -> Star:
    """Build the dimensions and the fact from one silver table.

    Numbering a dimension and joining the fact to it are whole shuffles, so a
    report leaves out those whose keys it doesn't use.
    """
    customers = dim_customer(silver, partitions) if customers else None
    products = dim_product(silver, partitions) if products else None
    dates = dim_date(silver)
    return Star(customers, products, dates, fact_sales(silver, customers, products))


def publish_gold(store: TableStore, star: Star) -> Star:
    """Overwrite the four gold tables, dimensions before the fact."""
    store.overwrite(star.dim_customer, "gold", "dim_customer")
    store.overwrite(star.dim_product, "gold", "dim_product")
    store.overwrite(star.dim_date, "gold", "dim_date")
    store.overwrite(star.fact, "gold", "fact_sales")
    return read_gold(store)


def read_gold(store: TableStore) -> Star:
    return Star(
        store.read("gold", "dim_customer"),
        store.read("gold", "dim_product"),
        store.read("gold", "dim_date"),
        store.read("gold", "fact_sales"),
    )


def consistency_checks(silver: DataFrame, star: Star) -> DataFrame:
    """Post-build checks, one row per check with ``passed``.

    All figures come from a handful of aggregates (no row-level comparison),
    combined on the driver into a six-row result.
    """
    spark = silver.sparkSession
    silver_figures = silver.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("gross_amount").alias("gross")
    ).first()
    fact_figures = star.fact.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_amount").alias("sales")
    ).first()

    def dense(dim: DataFrame, key: str) -> bool:
        f = dim.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(key).alias("d"),
            F.min(key).alias("lo"),
            F.max(key).alias("hi"),
            F.count_if(F.col(key).isNull()).alias("nulls"),
        ).first()
        if f["n"] == 0:
            return True
        return f["nulls"] == 0 and f["d"] == f["n"] and f["lo"] == 1 and f["hi"] == f["n"]

    customers_unique = (
        star.dim_customer.groupBy(
            F.coalesce("customer_name", F.lit("")), F.coalesce("customer_email", F.lit(""))
        )
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .count()
        == 0
    )
    dates = star.dim_date.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("date_key").alias("d")
    ).first()
    checks = [
        ("fact_rows", fact_figures["rows"] == silver_figures["rows"]),
        ("sales_amount", fact_figures["sales"] == silver_figures["gross"]),
        ("customer_keys", dense(star.dim_customer, "customer_key")),
        ("product_keys", dense(star.dim_product, "product_key")),
        ("customer_members_unique", customers_unique),
        ("date_keys_unique", dates["n"] == dates["d"]),
    ]
    return spark.createDataFrame(checks, "check_name string, passed boolean")


class StarCheckFailed(RuntimeError):
    """A post-build check failed; the refresh must not publish."""


def require_consistent(checks: DataFrame) -> None:
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise StarCheckFailed("star checks failed: " + ", ".join(failed))


# -- jobs ------------------------------------------------------------------


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "silver_current")


def build_dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customer dimension from the current silver table, written to gold."""
    store = TableStore(spark)
    store.overwrite(dim_customer(_silver(spark, source_dir)), "gold", "dim_customer")
    return store.read("gold", "dim_customer")


def build_dim_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold product dimension from the current silver table, written to gold."""
    store = TableStore(spark)
    store.overwrite(dim_product(_silver(spark, source_dir)), "gold", "dim_product")
    return store.read("gold", "dim_product")


def build_dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold date dimension from the current silver table, written to gold."""
    store = TableStore(spark)
    store.overwrite(dim_date(_silver(spark, source_dir)), "gold", "dim_date")
    return store.read("gold", "dim_date")


def build_fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold fact from the current silver table, written to gold.

    The missing-key audit is taken with ``observe`` while the fact is written,
    so the joins run once; the figure is kept on ``store.last_missing_keys``.
    """
    store = TableStore(spark)
    star = build_star(_silver(spark, source_dir))
    write_fact_with_audit(store, star.fact)
    return store.read("gold", "fact_sales")


def write_fact_with_audit(store: TableStore, fact: DataFrame) -> dict:
    """Overwrite gold.fact_sales and report rows missing any dimension key."""
    from pyspark.sql import Observation

    audit = Observation("fact_audit")
    observed = fact.observe(
        audit,
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(missing_key_condition()).alias("missing_key_rows"),
    )
    store.overwrite(observed, "gold", "fact_sales")
    figures = audit.get
    store.last_missing_keys = figures
    logging.getLogger("starmart").info(
        "gold fact: %d rows, %d missing a dimension key", figures["fact_rows"], figures["missing_key_rows"]
    )
    return figures


def facts_missing_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows lacking any dimension key, for follow-up."""
    return missing_key_rows(build_star(_silver(spark, source_dir)).fact)


def missing_key_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit figure of the fact build."""
    return missing_key_count(build_star(_silver(spark, source_dir)).fact)


def gold_consistency_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post-build checks of the star built from the current silver table.

    The gold tables are written first and checked as written, so the fact's
    joins run once.
    """
    silver = _silver(spark, source_dir)
    store = TableStore(spark)
    star = publish_gold(store, build_star(silver))
    return consistency_checks(silver, star)
