"""Reference SQL (DuckDB dialect) for the jobs on customers over time."""

from starmart.plans.history_sql import BUILD_CUSTOMER_HISTORY_SQL
from starmart.plans.landing_sql import CLEANED_LANDED
from starmart.plans.silver_sql import LOAD_SILVER_ORDERS_SQL

KEEP_CUSTOMER_KEYS_SQL = f"""
WITH {CLEANED_LANDED},
pairs AS (
  SELECT left(customer_name, 200) AS customer_name, left(customer_email, 200) AS customer_email, min(batch_id) AS first_batch
  FROM cleaned
  WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL AND (customer_name IS NOT NULL OR customer_email IS NOT NULL)
  GROUP BY 1, 2),
added AS (
  SELECT * FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM wh_dim_customer d
    WHERE coalesce(d.customer_name, '') = coalesce(p.customer_name, '') AND coalesce(d.customer_email, '') = coalesce(p.customer_email, '')))
SELECT customer_key, customer_name, customer_email, CAST(NULL AS BIGINT) AS first_batch FROM wh_dim_customer
UNION ALL
SELECT (SELECT greatest(max(d.customer_key), (SELECT max(customer_key) FROM wh_fact_sales)) FROM wh_dim_customer d)
    + row_number() OVER (ORDER BY first_batch, customer_name NULLS FIRST, customer_email NULLS FIRST),
  customer_name, customer_email, first_batch
FROM added
"""

FACT_SALES_WITH_NAME_HISTORY_SQL = f"""
WITH versions AS ({BUILD_CUSTOMER_HISTORY_SQL}),
silver AS ({LOAD_SILVER_ORDERS_SQL}),
dated AS (
  SELECT o.customer_email, o.order_date, coalesce(max(v.version) FILTER (CAST(v.valid_from AS DATE) <= o.order_date), 1) AS version
  FROM (SELECT DISTINCT customer_email, order_date FROM silver WHERE order_date IS NOT NULL) o JOIN versions v USING (customer_email)
  GROUP BY 1, 2)
SELECT s.sales_order_number, s.line_number, s.customer_email, s.order_date, t.version, v.customer_name AS name_then,
  s.gross_amount AS sales_amount
FROM silver s
LEFT JOIN dated t ON t.customer_email = s.customer_email AND t.order_date = s.order_date
LEFT JOIN versions v ON v.customer_email = t.customer_email AND v.version = t.version
"""
