"""Reference SQL (DuckDB dialect) for the sales reports."""

from starmart.plans.star_sql import STAR

SALES_BY_YEAR_MONTH_SQL = f"""
WITH {STAR}
SELECT d.year, d.month, count(*) AS line_count,
  CAST(sum(f.sales_amount) AS DECIMAL(38,4)) AS sales_amount,
  CAST(sum(f.tax_amount_line) AS DECIMAL(29,4)) AS tax_amount_line,
  CAST(sum(f.total_amount) AS DECIMAL(38,4)) AS total_amount
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month
"""

SALES_BY_CUSTOMER_SQL = f"""
WITH {STAR}
SELECT f.customer_key, any_value(c.customer_name) AS customer_name, any_value(c.customer_email) AS customer_email,
  count(*) AS line_count, count(DISTINCT f.sales_order_number) AS order_count,
  CAST(sum(f.sales_amount) AS DECIMAL(38,4)) AS sales_amount,
  CAST(sum(f.tax_amount_line) AS DECIMAL(29,4)) AS tax_amount_line,
  CAST(sum(f.total_amount) AS DECIMAL(38,4)) AS total_amount
FROM fact f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY f.customer_key
"""

SALES_BY_PRODUCT_SQL = f"""
WITH {STAR}
SELECT f.product_key, any_value(p.product_name) AS product_name, count(*) AS line_count,
  CAST(sum(f.quantity) AS BIGINT) AS quantity,
  CAST(sum(f.sales_amount) AS DECIMAL(38,4)) AS sales_amount,
  CAST(sum(f.tax_amount_line) AS DECIMAL(29,4)) AS tax_amount_line,
  CAST(sum(f.total_amount) AS DECIMAL(38,4)) AS total_amount
FROM fact f LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY f.product_key
"""

SALES_BY_WEEKDAY_SQL = f"""
WITH {STAR}
SELECT d.day_of_week, any_value(d.is_weekend) AS is_weekend, count(*) AS line_count,
  CAST(sum(f.sales_amount) AS DECIMAL(38,4)) AS sales_amount,
  CAST(sum(f.tax_amount_line) AS DECIMAL(29,4)) AS tax_amount_line,
  CAST(sum(f.total_amount) AS DECIMAL(38,4)) AS total_amount
FROM fact f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.day_of_week
"""

SALES_SUBTOTALS_SQL = f"""
WITH {STAR}
SELECT d.year, p.product_name, d.day_of_week, grouping(d.year) = 1 AS all_years, grouping(p.product_name) = 1 AS all_products,
  grouping(d.day_of_week) = 1 AS all_weekdays, count(*) AS line_count, CAST(sum(f.sales_amount) AS DECIMAL(38,4)) AS sales_amount
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY CUBE (d.year, p.product_name, d.day_of_week)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {STAR},
rev AS (SELECT f.product_key, p.product_name, CAST(sum(f.sales_amount) AS DECIMAL(38,4)) AS revenue
        FROM fact f JOIN dim_product p ON f.product_key = p.product_key
        GROUP BY f.product_key, p.product_name HAVING sum(f.sales_amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INT) AS rank, product_key, product_name, revenue
FROM rev ORDER BY revenue DESC, product_name LIMIT 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {STAR},
rev AS (SELECT f.customer_key, CAST(sum(f.total_amount) AS DECIMAL(38,4)) AS revenue
        FROM fact f WHERE f.customer_key IS NOT NULL
        GROUP BY f.customer_key HAVING sum(f.total_amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, r.customer_key) AS INT) AS rank, r.customer_key,
  c.customer_name, c.customer_email, revenue
FROM rev r JOIN dim_customer c ON r.customer_key = c.customer_key
ORDER BY revenue DESC, r.customer_key LIMIT 10
"""

SUMMARIZE_SALES_SQL = f"""
WITH {STAR}
SELECT date_key, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(unit_price) AS DECIMAL(28,4)) AS unit_price, CAST(sum(tax_amount) AS DECIMAL(28,4)) AS tax_amount,
  CAST(sum(sales_amount) AS DECIMAL(38,4)) AS sales_amount,
  CAST(sum(tax_amount_line) AS DECIMAL(29,4)) AS tax_amount_line,
  CAST(sum(total_amount) AS DECIMAL(38,4)) AS total_amount
FROM fact GROUP BY date_key
"""

ORDER_TOTALS_SQL = """
SELECT sales_order_number, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,4)) AS sales_amount,
  CAST(sum(tax_amount) AS DECIMAL(28,4)) AS tax_amount,
  CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price + tax_amount) AS DECIMAL(38,4)) AS total_amount
FROM silver_current WHERE sales_order_number IS NOT NULL GROUP BY sales_order_number
"""

CUSTOMER_ORDER_HISTORY_SQL = """
SELECT lower(trim(customer_email, ' ')) AS customer_email, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date, count(DISTINCT sales_order_number) AS order_count,
  count(*) AS line_count, count(DISTINCT customer_name) AS name_count
FROM silver_current WHERE customer_email IS NOT NULL GROUP BY 1
"""

EMAIL_NAME_VARIANTS_SQL = """
SELECT e AS customer_email, count(*) AS name_count, list_sort(list(n)) AS names
FROM (SELECT DISTINCT trim(customer_name, ' ') AS n, lower(trim(customer_email, ' ')) AS e FROM silver_current)
WHERE e IS NOT NULL AND n IS NOT NULL
GROUP BY e HAVING count(*) >= 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT sales_order_number AS basket, trim(product_name, ' ') AS product FROM silver_current
  WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL AND product_name IS NOT NULL),
orders AS (SELECT product, count(*) AS n FROM baskets GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
  CAST(orders_together * (SELECT count(DISTINCT basket) FROM baskets) AS DOUBLE) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN orders a ON a.product = product_a JOIN orders b ON b.product = product_b
"""

CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH lines AS (
  SELECT lower(trim(customer_email, ' ')) AS customer, date_trunc('month', order_date) AS month, gross_amount
  FROM silver_current WHERE trim(customer_email, ' ') <> '' AND order_date IS NOT NULL),
placed AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort FROM lines),
sizes AS (SELECT cohort, count(DISTINCT customer) AS cohort_size FROM placed GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
  count(DISTINCT customer) AS customers, any_value(cohort_size) AS cohort_size,
  CAST(sum(gross_amount) AS DECIMAL(38,4)) AS sales_amount
FROM placed JOIN sizes USING (cohort) GROUP BY cohort, month
"""
