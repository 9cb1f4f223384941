"""Reference SQL (DuckDB dialect) for the star schema built from
``silver_current``; dimension keys use a global ROW_NUMBER, which the Spark
plan reproduces without a single-partition window."""

from starmart.plans.landing_sql import DATE_ATTRIBUTES

STAR = """
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_name NULLS FIRST, customer_email NULLS FIRST) AS INT) AS customer_key,
         customer_name, customer_email
  FROM (SELECT DISTINCT trim(customer_name, ' ') AS customer_name, lower(trim(customer_email, ' ')) AS customer_email
        FROM silver_current)
  WHERE customer_name IS NOT NULL OR customer_email IS NOT NULL),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_name) AS INT) AS product_key, product_name
  FROM (SELECT DISTINCT trim(product_name, ' ') AS product_name FROM silver_current)
  WHERE product_name IS NOT NULL),
dim_date AS (
  SELECT {date_attributes}
  FROM (SELECT DISTINCT order_date AS d FROM silver_current WHERE order_date IS NOT NULL)),
fact AS (
  SELECT s.sales_order_number, s.line_number, c.customer_key, p.product_key, dd.date_key, s.order_date,
    s.quantity, s.unit_price, s.tax_amount,
    CAST(CAST(s.quantity AS DECIMAL(10,0)) * s.unit_price AS DECIMAL(30,4)) AS sales_amount,
    CAST(s.tax_amount AS DECIMAL(19,4)) AS tax_amount_line,
    CAST(CAST(s.quantity AS DECIMAL(10,0)) * s.unit_price + s.tax_amount AS DECIMAL(31,4)) AS total_amount,
    s.etl_loaded_at
  FROM silver_current s
  LEFT JOIN dim_customer c
    ON coalesce(s.customer_name, '') = coalesce(c.customer_name, '')
   AND coalesce(s.customer_email, '') = coalesce(c.customer_email, '')
  LEFT JOIN dim_product p ON s.product_name = p.product_name
  LEFT JOIN dim_date dd ON s.order_date = dd.date)
""".format(date_attributes=DATE_ATTRIBUTES)

BUILD_DIM_CUSTOMER_SQL = f"WITH {STAR} SELECT * FROM dim_customer"
BUILD_DIM_PRODUCT_SQL = f"WITH {STAR} SELECT * FROM dim_product"
BUILD_DIM_DATE_SQL = f"WITH {STAR} SELECT * FROM dim_date"
BUILD_FACT_SALES_SQL = f"WITH {STAR} SELECT * FROM fact"
FACTS_MISSING_KEYS_SQL = (
    f"WITH {STAR} SELECT * FROM fact "
    "WHERE customer_key IS NULL OR product_key IS NULL OR date_key IS NULL"
)
MISSING_KEY_COUNT_SQL = f"""
WITH {STAR}
SELECT count(*) AS fact_rows,
  count(*) FILTER (WHERE customer_key IS NULL OR product_key IS NULL OR date_key IS NULL) AS missing_key_rows
FROM fact
"""
