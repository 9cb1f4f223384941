"""Reference SQL (DuckDB dialect) for conforming, publishing and reconciling."""

from starmart.plans.star_sql import STAR

CONFORMED = """
c_customer AS (SELECT CAST(customer_key AS BIGINT) AS customer_key, substr(customer_name, 1, 200) AS customer_name,
                      substr(customer_email, 1, 200) AS customer_email FROM dim_customer),
c_product AS (SELECT CAST(product_key AS BIGINT) AS product_key, substr(product_name, 1, 200) AS product_name
              FROM dim_product),
c_fact AS (SELECT substr(sales_order_number, 1, 50) AS sales_order_number, line_number,
                  CAST(customer_key AS BIGINT) AS customer_key, CAST(product_key AS BIGINT) AS product_key,
                  date_key, order_date, quantity, unit_price, tax_amount,
                  CAST(sales_amount AS DECIMAL(18,4)) AS sales_amount,
                  CAST(tax_amount_line AS DECIMAL(18,4)) AS tax_amount_line,
                  CAST(total_amount AS DECIMAL(18,4)) AS total_amount, etl_loaded_at FROM fact)
"""

CONFORM_DIM_CUSTOMER_SQL = f"WITH {STAR}, {CONFORMED} SELECT * FROM c_customer"
CONFORM_DIM_PRODUCT_SQL = f"WITH {STAR}, {CONFORMED} SELECT * FROM c_product"
CONFORM_FACT_SALES_SQL = f"WITH {STAR}, {CONFORMED} SELECT * FROM c_fact"

PUBLISH_DIM_CUSTOMER_SQL = f"""
WITH {STAR}, {CONFORMED}
SELECT t.customer_key,
  CASE WHEN s.customer_key IS NULL THEN t.customer_name ELSE s.customer_name END AS customer_name,
  CASE WHEN s.customer_key IS NULL THEN t.customer_email ELSE s.customer_email END AS customer_email
FROM wh_dim_customer t LEFT JOIN c_customer s ON t.customer_key = s.customer_key
UNION ALL
SELECT * FROM c_customer s WHERE s.customer_key NOT IN (SELECT customer_key FROM wh_dim_customer)
"""

PUBLISH_DIM_PRODUCT_SQL = f"""
WITH {STAR}, {CONFORMED}
SELECT t.product_key, CASE WHEN s.product_key IS NULL THEN t.product_name ELSE s.product_name END AS product_name
FROM wh_dim_product t LEFT JOIN c_product s ON t.product_key = s.product_key
UNION ALL
SELECT * FROM c_product s WHERE s.product_key NOT IN (SELECT product_key FROM wh_dim_product)
"""

_FACT_COLS = [
    "sales_order_number", "line_number", "customer_key", "product_key", "date_key", "order_date",
    "quantity", "unit_price", "tax_amount", "sales_amount", "tax_amount_line", "total_amount",
]
_TAKE = ",\n  ".join(
    f"CASE WHEN s.sales_order_number IS NULL THEN t.{c} ELSE s.{c} END AS {c}" for c in _FACT_COLS
)

_ONE_PER_KEY = ", ".join(f"{c} DESC NULLS LAST" for c in _FACT_COLS[2:] + ["etl_loaded_at"])
_SOURCE = f"""
src AS (SELECT * FROM c_fact WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL),
src_one AS (SELECT * FROM src QUALIFY row_number() OVER (
  PARTITION BY sales_order_number, line_number ORDER BY {_ONE_PER_KEY}) = 1)
"""

PUBLISH_FACT_BY_LINE_SQL = f"""
WITH {STAR}, {CONFORMED}, {_SOURCE}
SELECT {_TAKE},
  CASE WHEN s.sales_order_number IS NULL THEN timezone('UTC', t.etl_loaded_at) ELSE s.etl_loaded_at END AS etl_loaded_at
FROM wh_fact_sales t LEFT JOIN src_one s
  ON t.sales_order_number = s.sales_order_number AND t.line_number = s.line_number
UNION ALL
SELECT * FROM src s WHERE NOT EXISTS (
  SELECT 1 FROM wh_fact_sales t WHERE t.sales_order_number = s.sales_order_number AND t.line_number = s.line_number)
"""

PUBLISH_FACT_BY_ORDER_SQL = f"""
WITH {STAR}, {CONFORMED},
src AS (SELECT * FROM c_fact WHERE sales_order_number IS NOT NULL)
SELECT * REPLACE (timezone('UTC', etl_loaded_at) AS etl_loaded_at) FROM wh_fact_sales t
WHERE t.sales_order_number IS NULL OR t.sales_order_number NOT IN (SELECT sales_order_number FROM src)
UNION ALL
SELECT * FROM src
"""

PUBLISH_WAREHOUSE_SQL = f"""
WITH {STAR}, {CONFORMED}, {_SOURCE}
SELECT 'dim_customer' AS table_name,
  (SELECT count(*) FROM wh_dim_customer) + (SELECT count(*) FROM c_customer
     WHERE customer_key NOT IN (SELECT customer_key FROM wh_dim_customer)) AS row_count
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM wh_dim_product) + (SELECT count(*) FROM c_product
     WHERE product_key NOT IN (SELECT product_key FROM wh_dim_product))
UNION ALL
SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL
SELECT 'fact_sales', (SELECT count(*) FROM wh_fact_sales)
  + (SELECT count(*) FROM src s WHERE NOT EXISTS (
  SELECT 1 FROM wh_fact_sales t WHERE t.sales_order_number = s.sales_order_number AND t.line_number = s.line_number))
"""

DIMENSION_KEY_DRIFT_SQL = f"""
WITH {STAR}, {CONFORMED},
n AS (SELECT product_name, min(product_key) AS new_key FROM c_product GROUP BY 1),
o AS (SELECT product_name, CAST(min(product_key) AS BIGINT) AS old_key FROM wh_dim_product GROUP BY 1)
SELECT coalesce(o.product_name, n.product_name) AS product_name, o.old_key, n.new_key,
  CASE WHEN o.old_key IS NULL THEN 'added' WHEN n.new_key IS NULL THEN 'removed'
       WHEN o.old_key = n.new_key THEN 'same' ELSE 'moved' END AS status
FROM o FULL OUTER JOIN n ON o.product_name = n.product_name
"""

WAREHOUSE_ORPHAN_KEYS_SQL = """
SELECT 'customer' AS dimension, CAST(customer_key AS BIGINT) AS key_value, count(*) AS fact_rows
FROM wh_fact_sales WHERE customer_key IS NOT NULL
  AND customer_key NOT IN (SELECT customer_key FROM wh_dim_customer)
GROUP BY customer_key
UNION ALL
SELECT 'product', CAST(product_key AS BIGINT), count(*)
FROM wh_fact_sales WHERE product_key IS NOT NULL
  AND product_key NOT IN (SELECT product_key FROM wh_dim_product)
GROUP BY product_key
"""

SILVER_WAREHOUSE_RECONCILE_SQL = """
WITH s AS (SELECT sales_order_number, line_number, count(*) AS n, any_value(quantity) AS q,
                  any_value(unit_price) AS p, any_value(tax_amount) AS t, any_value(order_date) AS d
           FROM silver_current WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL GROUP BY 1, 2),
w AS (SELECT sales_order_number, line_number, count(*) AS n, any_value(quantity) AS q,
             any_value(unit_price) AS p, any_value(tax_amount) AS t, any_value(order_date) AS d
      FROM wh_fact_sales WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(s.sales_order_number, w.sales_order_number) AS sales_order_number,
             coalesce(s.line_number, w.line_number) AS line_number,
        CASE WHEN s.n > 1 OR w.n > 1 THEN 'duplicate'
             WHEN w.n IS NULL THEN 'missing'
             WHEN s.n IS NULL THEN 'extra'
             WHEN s.q IS DISTINCT FROM w.q OR s.p IS DISTINCT FROM w.p OR s.t IS DISTINCT FROM w.t
               OR s.d IS DISTINCT FROM w.d THEN 'changed' END AS status
      FROM s FULL OUTER JOIN w ON s.sales_order_number = w.sales_order_number AND s.line_number = w.line_number)
SELECT * FROM j WHERE status IS NOT NULL
"""
