"""Reference SQL (DuckDB dialect) for the silver load jobs."""

from starmart.plans.landing_sql import CLEANED_LANDED, SILVER_SELECT

_MERGE = """
src AS (
  SELECT {silver} FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_number, line_number
                                 ORDER BY batch_id DESC, file_name DESC, row_in_file DESC) AS rn
    FROM {rows} WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL)
  WHERE rn = 1),
merged AS (
  SELECT
    CASE WHEN s.sales_order_number IS NULL THEN t.sales_order_number ELSE s.sales_order_number END AS sales_order_number,
    CASE WHEN s.sales_order_number IS NULL THEN t.line_number ELSE s.line_number END AS line_number,
    CASE WHEN s.sales_order_number IS NULL THEN t.customer_name ELSE s.customer_name END AS customer_name,
    CASE WHEN s.sales_order_number IS NULL THEN t.customer_email ELSE s.customer_email END AS customer_email,
    CASE WHEN s.sales_order_number IS NULL THEN t.product_name ELSE s.product_name END AS product_name,
    CASE WHEN s.sales_order_number IS NULL THEN t.quantity ELSE s.quantity END AS quantity,
    CASE WHEN s.sales_order_number IS NULL THEN t.unit_price ELSE s.unit_price END AS unit_price,
    CASE WHEN s.sales_order_number IS NULL THEN t.tax_amount ELSE s.tax_amount END AS tax_amount,
    CASE WHEN s.sales_order_number IS NULL THEN t.order_date ELSE s.order_date END AS order_date,
    CASE WHEN s.sales_order_number IS NULL THEN t.gross_amount ELSE s.gross_amount END AS gross_amount,
    CASE WHEN s.sales_order_number IS NULL THEN timezone('UTC', t.etl_loaded_at) ELSE s.etl_loaded_at END AS etl_loaded_at
  FROM silver_current t LEFT JOIN src s
    ON t.sales_order_number = s.sales_order_number AND t.line_number = s.line_number
  UNION ALL
  SELECT * FROM src s WHERE NOT EXISTS (
    SELECT 1 FROM silver_current t
    WHERE t.sales_order_number = s.sales_order_number AND t.line_number = s.line_number))
"""

MERGE_UPSERT_SILVER_SQL = f"""
WITH {CLEANED_LANDED},
latest AS (SELECT * FROM cleaned WHERE batch_id = (SELECT max(batch_id) FROM landed_lines)),
{_MERGE.format(silver=SILVER_SELECT, rows="latest")}
SELECT * FROM merged
"""

LOAD_SILVER_ORDERS_SQL = f"""
WITH {CLEANED_LANDED},
{_MERGE.format(silver=SILVER_SELECT, rows="cleaned")}
SELECT * FROM merged
"""

SILVER_ROW_COUNT_SQL = f"""
WITH {CLEANED_LANDED},
{_MERGE.format(silver=SILVER_SELECT, rows="cleaned")}
SELECT count(*) AS row_count FROM merged
"""

REPLAY_LANDINGS_INTO_SILVER_SQL = f"""
WITH {CLEANED_LANDED},
stamped AS (SELECT * REPLACE (timezone('UTC', landed_at) AS etl_loaded_at) FROM cleaned),
{_MERGE.format(silver=SILVER_SELECT, rows="stamped")}
SELECT * FROM merged
"""

WITHDRAW_LANDING_SQL = REPLAY_LANDINGS_INTO_SILVER_SQL.replace(
    "WITH ",
    """WITH sizes AS (SELECT batch_id, count(*) AS n FROM main.landed_lines GROUP BY batch_id),
landed_lines AS (
  SELECT * FROM main.landed_lines WHERE batch_id IS DISTINCT FROM (
    SELECT batch_id FROM sizes WHERE batch_id < (SELECT max(batch_id) FROM sizes) ORDER BY n DESC, batch_id LIMIT 1)),
""",
    1,
)
