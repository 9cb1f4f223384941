"""Customers over time: keys that never move, names as they were, misspelt names, and how many there were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import normalize_email, trim_spaces
from starmart.functions.text import utc_date
from starmart.operators.asof import known_at
from starmart.operators.clean import clean_order_lines
from starmart.operators.numbering import number_members
from starmart.operators.similar_text import similar_pairs
from starmart.operators.sketches import daily_members, members_between
from starmart.plans.history import customer_names
from starmart.plans.landing import LOAD_INSTANT
from starmart.plans.silver import SILVER, load_silver
from starmart.session import stored
from starmart.sources.schemas import ORDER_KEY
from starmart.sources.tables import TableStore, read_source

CUSTOMERS = ("wh", "dim_customer")
DAILY_CUSTOMERS = ("gold", "daily_customers")
_PAIR = ["customer_name", "customer_email"]
_LONGEST = 200  # characters of a name or an email in the warehouse


# -- keys that never move ------------------------------------------------------


def new_customers(landed: DataFrame, dimension: DataFrame, highest_key: int) -> DataFrame:
    """Customers of ``landed`` that ``dimension`` lacks, with the next keys above ``highest_key``.

    Keys follow the landing that brought a customer first, then name and email in
    code-point order, nulls first.  So they are the same whether landings come
    one by one or together, and however the rows are spread.
    """
    lines = clean_order_lines(landed, carry=["batch_id"]).dropna(subset=ORDER_KEY)
    pairs = lines.select("batch_id", *[F.substring(c, 1, _LONGEST).alias(c) for c in _PAIR]).dropna(how="all", subset=_PAIR)
    first = pairs.groupBy(*_PAIR).agg(F.min("batch_id").alias("first_batch"))
    known = dimension.select(*[F.coalesce(c, F.lit("")).alias(f"known_{c}") for c in _PAIR])
    same = [F.coalesce(c, F.lit("")) == F.col(f"known_{c}") for c in _PAIR]
    numbered = number_members(first.join(known, same, "left_anti"), ["first_batch", *_PAIR], "customer_key", key_type="bigint")
    return numbered.select((F.col("customer_key") + highest_key).alias("customer_key"), *_PAIR, "first_batch")


def register_customers(store: TableStore, landed: DataFrame, facts: DataFrame, dimension: DataFrame | None = None) -> None:
    """Add the new customers of one or more landings to the warehouse dimension, whose other rows stay as they are.

    Keys that only ``facts`` still hold are not given out again.  ``dimension``
    is the table as published where the store doesn't hold it yet.
    """
    dimension = store.read_or(*CUSTOMERS, dimension)
    if "first_batch" not in dimension.columns:
        dimension = dimension.withColumn("first_batch", F.lit(None).cast("bigint"))
    keys = dimension.select("customer_key").unionByName(facts.select("customer_key"))
    highest = keys.agg(F.max("customer_key")).first()[0] or 0
    store.overwrite(dimension.unionByName(new_customers(landed, dimension, highest)), *CUSTOMERS)


# -- names as they were -----------------------------------------------------------


def sales_with_names(silver: DataFrame, names: DataFrame) -> DataFrame:
    """Silver lines with the name that their email had on the order date.

    ``names`` are versions by ``customer_names``.  The first known name counts for
    earlier orders too.  Lines without an email or a date have no name.
    """
    since = F.when(F.col("version") == 1, F.lit("0001-01-01").cast("date")).otherwise(utc_date("valid_from"))
    versions = names.select("customer_email", since.alias("since"), F.struct("version", "customer_name").alias("then"))
    sales = silver.select(*ORDER_KEY, "customer_email", "order_date", F.col("gross_amount").alias("sales_amount"))
    named = known_at(sales, versions, "customer_email", "order_date", "since", "then")
    return named.select(*ORDER_KEY, "customer_email", "order_date", "then.version", F.col("then.customer_name").alias("name_then"), "sales_amount")


# -- misspelt names ----------------------------------------------------------------


def misspelt_names(landed: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of customer names within ``edits`` typing errors, the more frequent one as ``name``.

    Names are compared in lower case and without spaces at their ends.
    """
    name = F.lower(trim_spaces("customer_name"))
    counts = stored(landed.groupBy(name.alias("name")).agg(F.count("*").alias("lines")).where("name <> ''"), "names")
    a, b = F.col("left"), F.col("right")
    more = (a["lines"] > b["lines"]) | ((a["lines"] == b["lines"]) & (a["name"] < b["name"]))
    pairs = similar_pairs(counts, "name", edits).select(F.when(more, a).otherwise(b).alias("name"), F.when(more, b).otherwise(a).alias("variant"), "edits")
    return pairs.select(
        "name.name", F.col("variant.name").alias("variant"), "edits", F.col("name.lines").alias("name_lines"), F.col("variant.lines").alias("variant_lines")
    )


# -- how many there were -------------------------------------------------------------


def customers_per_day(silver: DataFrame) -> DataFrame:
    """A small summary of the customers of each order date, for ``members_between``; a customer is an email."""
    return daily_members(silver.withColumn("customer", F.nullif(normalize_email("customer_email"), F.lit(""))), "order_date", "customer")


def customers_between_months(daily: DataFrame) -> DataFrame:
    """Distinct customers from each month with orders to each later one, both included."""
    # At most one element for each month of the calendar.
    months = daily.agg(F.collect_set(F.trunc("day", "MM")).alias("months"))
    spans = months.select("months", F.explode("months").alias("from_month")).select("from_month", F.explode("months").alias("to_month"))
    spans = spans.where("from_month <= to_month").withColumn("last_day", F.last_day("to_month"))
    found = members_between(daily, spans, "from_month", "last_day")
    return found.select("from_month", "to_month", F.col("members").alias("customers"))


# -- jobs ------------------------------------------------------------------------------


def keep_customer_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse customer dimension with the new members of every landing."""
    landed, facts, dimension = (read_source(spark, source_dir, t) for t in ("landed_lines", "wh_fact_sales", "wh_dim_customer"))
    store = TableStore(spark)
    register_customers(store, landed, facts, dimension)
    return store.read(*CUSTOMERS)


def fact_sales_with_name_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the customer's name at the time of the order."""
    landed, store = read_source(spark, source_dir, "landed_lines"), TableStore(spark)
    load_silver(store, landed, LOAD_INSTANT, initial=read_source(spark, source_dir, "silver_current"))
    return sales_with_names(store.read(*SILVER), stored(customer_names(landed), "customer-names"))


def misspelt_customer_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names that differ by one or two typing errors."""
    return misspelt_names(read_source(spark, source_dir, "landed_lines"))


def distinct_customers_any_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of every span of months, from stored daily summaries."""
    store = TableStore(spark)
    store.overwrite(customers_per_day(read_source(spark, source_dir, "silver_current")), *DAILY_CUSTOMERS)
    return customers_between_months(store.read(*DAILY_CUSTOMERS))
