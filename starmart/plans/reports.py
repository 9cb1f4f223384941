"""Sales reports over the star schema and the silver table.

Reports aggregate the fact on its own keys first and join dimension
attributes only to the aggregated rows, so the joins see one row per member
instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import normalize_email, trim_spaces
from starmart.operators.facts import summarize
from starmart.plans.star import Star, build_star
from starmart.sources.tables import read_source

MONEY_SUMS = ["sales_amount", "tax_amount_line", "total_amount"]


def _star(spark: SparkSession, source_dir: str, customers: bool = False, products: bool = False) -> Star:
    """The star with only those dimensions that a report uses; dates cost no join."""
    return build_star(read_source(spark, source_dir, "silver_current"), customers=customers, products=products)


def _money_sums():
    return [F.sum(c).alias(c) for c in MONEY_SUMS]


def by_date_key(fact: DataFrame) -> DataFrame:
    """Partial result per date key: line count and money sums."""
    return fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("line_count"), *_money_sums())


def _resum(partial: DataFrame, by: list[str]) -> DataFrame:
    """Combine partial sums; results keep the type a single-level sum has."""
    types = {f.name: f.dataType for f in partial.schema.fields}
    return partial.groupBy(*by).agg(
        F.sum("line_count").alias("line_count"),
        *[F.sum(c).cast(types[c]).alias(c) for c in MONEY_SUMS],
    )


def sales_by_year_month(star: Star) -> DataFrame:
    """Line count and money sums per (year, month); no date key -> null group."""
    per_day = by_date_key(star.fact)
    dated = per_day.join(star.dim_date.select("date_key", "year", "month"), "date_key", "left")
    return _resum(dated, ["year", "month"])


def sales_by_weekday(star: Star) -> DataFrame:
    """Line count and money sums per weekday; facts without a date key left out."""
    per_day = by_date_key(star.fact.where(F.col("date_key").isNotNull()))
    dated = per_day.join(star.dim_date.select("date_key", "day_of_week", "is_weekend"), "date_key")
    return _resum(dated, ["day_of_week", "is_weekend"])


def sales_subtotals(star: Star) -> DataFrame:
    """Lines and net sales by every subset of year, product and weekday, down to the grand total.

    ``all_years``, ``all_products`` and ``all_weekdays`` tell a total from the
    group of facts without that member, since both have a null there.
    """
    per_day = star.fact.groupBy("date_key", "product_key").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales"))
    named = per_day.join(star.dim_date.select("date_key", "year", "day_of_week"), "date_key", "left")
    named = named.join(star.dim_product, "product_key", "left")
    # Summed once more, so that only one row of each combination is copied to the eight levels.
    by = {"year": "all_years", "product_name": "all_products", "day_of_week": "all_weekdays"}
    named = named.groupBy(*by).agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    totals = named.cube(*by).agg(
        *[F.grouping(column).cast("boolean").alias(flag) for column, flag in by.items()],
        F.sum("lines").alias("line_count"),
        F.sum("sales").cast("decimal(38,4)").alias("sales_amount"),
    )
    return totals.select(*by, *by.values(), "line_count", "sales_amount")


def sales_by_customer(star: Star) -> DataFrame:
    """Per customer key (null key as one group) with the member's name and email."""
    per_key = star.fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sales_order_number").alias("order_count"),
        *_money_sums(),
    )
    named = per_key.join(star.dim_customer, "customer_key", "left")
    return named.select(
        "customer_key",
        "customer_name",
        "customer_email",
        "line_count",
        "order_count",
        *MONEY_SUMS,
    )


def sales_by_product(star: Star) -> DataFrame:
    """Per product key (null key as one group): units and money sums."""
    per_key = star.fact.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        *_money_sums(),
    )
    named = per_key.join(star.dim_product, "product_key", "left")
    return named.select("product_key", "product_name", "line_count", "quantity", *MONEY_SUMS)


def top_products_by_revenue(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net sales (ties by name)."""
    revenue = (
        star.fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("sales_amount").alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .join(star.dim_product, "product_key")
    )
    top = revenue.orderBy(F.col("revenue").desc(), F.col("product_name").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_key", "product_name", "revenue")


def top_customers_by_revenue(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total including tax (ties by key)."""
    revenue = (
        star.fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("total_amount").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    top = revenue.orderBy(F.col("revenue").desc(), F.col("customer_key").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_key").asc()))
    ranked = top.select(rank.cast("int").alias("rank"), "customer_key", "revenue")
    return ranked.join(star.dim_customer, "customer_key", "left").select(
        "rank", "customer_key", "customer_name", "customer_email", "revenue"
    )


def summarize_by_date_key(star: Star) -> DataFrame:
    """Default warehouse aggregation of the fact by date key."""
    return summarize(star.fact, ["date_key"])


def order_totals(silver: DataFrame) -> DataFrame:
    """One row per non-null order number: lines, units, net, tax and total."""
    rows = silver.where(F.col("sales_order_number").isNotNull())
    net = F.col("quantity") * F.col("unit_price")
    return rows.groupBy("sales_order_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(net).alias("sales_amount"),
        F.sum("tax_amount").alias("tax_amount"),
        F.sum(net + F.col("tax_amount")).alias("total_amount"),
    )


def customer_order_history(silver: DataFrame) -> DataFrame:
    """Per normalized email: first and last order date, orders, lines, names."""
    rows = silver.where(F.col("customer_email").isNotNull()).withColumn(
        "customer_email", normalize_email("customer_email")
    )
    return rows.groupBy("customer_email").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("sales_order_number").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_name").alias("name_count"),
    )


def email_name_variants(silver: DataFrame) -> DataFrame:
    """Emails under two or more distinct names, with the names in code-point order."""
    pairs = (
        silver.select(
            trim_spaces("customer_name").alias("customer_name"),
            normalize_email("customer_email").alias("customer_email"),
        )
        .where(F.col("customer_email").isNotNull() & F.col("customer_name").isNotNull())
        .distinct()
    )
    grouped = pairs.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("customer_name")).alias("names"),
    )
    return grouped.where(F.col("name_count") >= 2)


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    A basket is an order's set of distinct products, so its pairs grow with
    the products of one order only.  Each product's and each pair's orders are
    counted before anything is joined to them.
    """
    baskets = (
        silver.where("sales_order_number IS NOT NULL AND line_number IS NOT NULL")
        .select("sales_order_number", trim_spaces("product_name").alias("product"))
        .where("product IS NOT NULL")
        .distinct()
    )
    orders = baskets.groupBy("product").agg(F.count("*").alias("orders"))
    total = baskets.agg(F.count_distinct("sales_order_number").alias("total"))
    other = baskets.select("sales_order_number", F.col("product").alias("product_b"))
    pairs = (
        baskets.withColumnRenamed("product", "product_a")
        .join(other, "sales_order_number")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    named = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(
        orders.toDF("product_b", "orders_b"), "product_b"
    )
    a, b, both, total_orders = [F.col(c).cast("double") for c in ("orders_a", "orders_b", "orders_together", "total")]
    lift = both * total_orders / (a * b)
    return named.join(F.broadcast(total)).select(  # one row
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def customer_retention_by_cohort(silver: DataFrame) -> DataFrame:
    """Customers who order again, and their sales, by month of first order and months since."""
    monthly = (
        silver.select(
            normalize_email("customer_email").alias("customer"),
            F.trunc("order_date", "month").alias("month"),
            "gross_amount",
        )
        .where("customer <> '' AND month IS NOT NULL")
        .groupBy("customer", "month")
        .agg(F.sum("gross_amount").cast("decimal(38,4)").alias("sales_amount"))
    )
    first = monthly.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (
        monthly.join(first, "customer")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("customers"), F.sum("sales_amount").cast("decimal(38,4)").alias("sales_amount"))
    )
    sizes = cohorts.where("months_since = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", "sales_amount"
    )


# -- jobs ------------------------------------------------------------------


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products are ordered together, and how much more often than by chance."""
    return products_bought_together(read_source(spark, source_dir, "silver_current"))


def customer_retention_by_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the customers of each first month, how many order again later, and for how much."""
    return customer_retention_by_cohort(read_source(spark, source_dir, "silver_current"))


def sales_by_year_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, tax and total by calendar year and month."""
    return sales_by_year_month(_star(spark, source_dir))


def sales_subtotals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by every mix of year, product and weekday."""
    return sales_subtotals(_star(spark, source_dir, products=True))


def sales_by_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, tax and total per customer of the star."""
    return sales_by_customer(_star(spark, source_dir, customers=True))


def sales_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and sales per product of the star."""
    return sales_by_product(_star(spark, source_dir, products=True))


def sales_by_weekday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by day of week and weekend flag."""
    return sales_by_weekday(_star(spark, source_dir))


def top_products_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest net sales."""
    return top_products_by_revenue(_star(spark, source_dir, products=True))


def top_customers_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest total including tax."""
    return top_customers_by_revenue(_star(spark, source_dir, customers=True))


def summarize_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default warehouse sums of the fact by date key."""
    return summarize_by_date_key(_star(spark, source_dir))


def order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sales order with its totals."""
    return order_totals(read_source(spark, source_dir, "silver_current"))


def customer_order_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer email: first and last order, orders and lines."""
    return customer_order_history(read_source(spark, source_dir, "silver_current"))


def email_name_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails appearing under more than one spelling of a name."""
    return email_name_variants(read_source(spark, source_dir, "silver_current"))


def customer_identity_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer members grouped into identities by shared email or by name."""
    from starmart.operators.dimensions import dim_customer
    from starmart.operators.identity import identity_clusters

    return identity_clusters(dim_customer(read_source(spark, source_dir, "silver_current")))
