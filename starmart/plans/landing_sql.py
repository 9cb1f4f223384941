"""Reference SQL (DuckDB dialect) for the landed-line jobs, used by the tests
to check the Spark plans.  Tables are registered as views under their names.

``CLEANED_LANDED`` is the silver cleaning written in SQL: trim removes U+0020
only, blanks become null, emails are lower-cased, and a date is valid only
in the exact shape yyyy-MM-dd.
"""

CLEANED_LANDED = """
cleaned AS (
  SELECT batch_id, landed_at, file_name, row_in_file, order_date_raw,
    NULLIF(trim(sales_order_number, ' '), '') AS sales_order_number,
    line_number,
    NULLIF(trim(customer_name, ' '), '') AS customer_name,
    lower(NULLIF(trim(customer_email, ' '), '')) AS customer_email,
    NULLIF(trim(product_name, ' '), '') AS product_name,
    quantity, unit_price, tax_amount,
    CASE WHEN regexp_full_match(trim(order_date_raw, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(trim(order_date_raw, ' ') AS DATE) END AS order_date,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(30,4)) AS gross_amount,
    TIMESTAMP '2025-01-01 00:00:00' AS etl_loaded_at
  FROM landed_lines)
"""

SILVER_SELECT = """sales_order_number, line_number, customer_name, customer_email, product_name,
  quantity, unit_price, tax_amount, order_date, gross_amount, etl_loaded_at"""

CLEAN_ORDER_LINES_SQL = f"WITH {CLEANED_LANDED} SELECT {SILVER_SELECT} FROM cleaned"

TRIM_AND_NULL_BLANKS_SQL = """
SELECT batch_id, landed_at, file_name, row_in_file,
  NULLIF(trim(sales_order_number, ' '), '') AS sales_order_number, line_number,
  NULLIF(trim(order_date_raw, ' '), '') AS order_date_raw,
  NULLIF(trim(customer_name, ' '), '') AS customer_name,
  NULLIF(trim(customer_email, ' '), '') AS customer_email,
  NULLIF(trim(product_name, ' '), '') AS product_name,
  quantity, unit_price, tax_amount
FROM landed_lines
"""

NORMALIZE_EMAILS_SQL = """
SELECT customer_email, lower(trim(customer_email, ' ')) AS email_normalized, count(*) AS n_rows
FROM landed_lines WHERE customer_email IS NOT NULL GROUP BY customer_email
"""

PARSE_ORDER_DATES_SQL = """
SELECT order_date_raw,
  CASE WHEN regexp_full_match(trim(order_date_raw, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(trim(order_date_raw, ' ') AS DATE) END AS order_date,
  count(*) AS n_rows
FROM landed_lines WHERE order_date_raw IS NOT NULL GROUP BY order_date_raw
"""

LINE_AMOUNTS_SQL = """
SELECT batch_id, file_name, row_in_file,
  CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(30,4)) AS sales_amount,
  CAST(tax_amount AS DECIMAL(19,4)) AS tax_amount_line,
  CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price + tax_amount AS DECIMAL(31,4)) AS total_amount
FROM landed_lines
"""

DATE_ATTRIBUTES = """
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS date_key, d AS date,
  CAST(day(d) AS INT) AS day, CAST(month(d) AS INT) AS month, strftime(d, '%B') AS month_name,
  CAST(quarter(d) AS INT) AS quarter, CAST(year(d) AS INT) AS year, strftime(d, '%a') AS day_of_week,
  CAST(weekofyear(d) AS INT) AS week_of_year, isodow(d) IN (6, 7) AS is_weekend
"""

CALENDAR_ATTRIBUTES_SQL = f"""
WITH {CLEANED_LANDED}
SELECT {DATE_ATTRIBUTES}
FROM (SELECT DISTINCT order_date AS d FROM cleaned WHERE order_date IS NOT NULL)
"""

VALIDATE_SOURCE_KEYS_SQL = f"""
WITH {CLEANED_LANDED},
rows AS (SELECT {SILVER_SELECT}, count(*) AS copies FROM cleaned GROUP BY ALL),
keys AS (SELECT sales_order_number, line_number, sum(copies) AS n_rows, count(*) AS n_distinct
         FROM rows GROUP BY sales_order_number, line_number)
SELECT sales_order_number, line_number,
  CASE WHEN sales_order_number IS NULL OR line_number IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason,
  CAST(n_rows AS BIGINT) AS n_rows, n_distinct
FROM keys WHERE sales_order_number IS NULL OR line_number IS NULL OR n_rows > 1
"""

DEDUPE_SOURCE_LATEST_SQL = f"""
WITH {CLEANED_LANDED}
SELECT {SILVER_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_number, line_number
                               ORDER BY batch_id DESC, file_name DESC, row_in_file DESC) AS rn
  FROM cleaned WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL)
WHERE rn = 1
"""

NUMBER_DIMENSION_MEMBERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e NULLS FIRST) AS INT) AS email_key, e AS customer_email
FROM (SELECT DISTINCT lower(trim(customer_email, ' ')) AS e FROM landed_lines)
"""

LOOKUP_CUSTOMER_KEY_SQL = f"""
WITH {CLEANED_LANDED},
dim AS (SELECT coalesce(customer_name, '') AS n, coalesce(customer_email, '') AS e,
               min(customer_key) AS customer_key FROM wh_dim_customer GROUP BY 1, 2)
SELECT c.batch_id, c.file_name, c.row_in_file,
  CASE WHEN c.customer_name IS NOT NULL OR c.customer_email IS NOT NULL THEN d.customer_key END AS customer_key
FROM cleaned c LEFT JOIN dim d
  ON coalesce(c.customer_name, '') = d.n AND coalesce(c.customer_email, '') = d.e
"""

LOOKUP_PRODUCT_KEY_SQL = f"""
WITH {CLEANED_LANDED},
dim AS (SELECT product_name, min(product_key) AS product_key FROM wh_dim_product GROUP BY 1)
SELECT c.batch_id, c.file_name, c.row_in_file, d.product_key
FROM cleaned c LEFT JOIN dim d ON c.product_name = d.product_name
"""

LOOKUP_DATE_KEY_SQL = f"""
WITH {CLEANED_LANDED},
dim AS (SELECT DISTINCT order_date AS date,
               CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INT) AS date_key
        FROM cleaned WHERE order_date IS NOT NULL)
SELECT c.batch_id, c.file_name, c.row_in_file, d.date_key
FROM cleaned c LEFT JOIN dim d ON c.order_date = d.date
"""

LATE_ARRIVALS_SQL = f"""
WITH {CLEANED_LANDED},
lags AS (SELECT batch_id, date_diff('day', order_date, CAST(timezone('UTC', landed_at) AS DATE)) AS lag
         FROM cleaned WHERE order_date IS NOT NULL)
SELECT batch_id, count(*) AS late_rows, CAST(max(lag) AS INT) AS max_lag_days
FROM lags WHERE lag > 7 GROUP BY batch_id
"""

CORRECTION_AUDIT_SQL = f"""
WITH {CLEANED_LANDED}
SELECT sales_order_number, line_number, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
  count(DISTINCT batch_id) AS n_batches,
  count(DISTINCT (order_date, customer_name, customer_email, product_name, quantity, unit_price, tax_amount)) AS n_versions
FROM cleaned WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL
GROUP BY sales_order_number, line_number HAVING count(DISTINCT batch_id) >= 2
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH {CLEANED_LANDED}
SELECT batch_id, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM landed_lines l WHERE l.batch_id = c.batch_id)) AS repeated_rows,
  count(*) FILTER (WHERE sales_order_number = 'sales_order_number') AS header_rows,
  count(*) FILTER (WHERE sales_order_number IS NULL OR line_number IS NULL) AS null_key_rows,
  count(*) FILTER (WHERE order_date_raw IS NOT NULL AND order_date IS NULL) AS bad_date_rows,
  count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS null_amount_rows,
  count(*) FILTER (WHERE quantity < 0) AS negative_quantity_rows
FROM cleaned c GROUP BY batch_id
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {CLEANED_LANDED}
SELECT batch_id, file_name, row_in_file,
  CASE WHEN sales_order_number = 'sales_order_number' THEN 'header'
       WHEN sales_order_number IS NULL OR line_number IS NULL THEN 'null_key'
       ELSE 'bad_date' END AS reason
FROM cleaned
WHERE sales_order_number = 'sales_order_number' OR sales_order_number IS NULL OR line_number IS NULL
   OR (order_date_raw IS NOT NULL AND order_date IS NULL)
"""

DUPLICATE_LANDING_REPORT_SQL = """
SELECT batch_id, file_name, n_rows, n_lines,
  CASE WHEN n_rows % n_lines = 0 THEN CAST(n_rows // n_lines AS BIGINT) END AS copies
FROM (SELECT batch_id, file_name, count(*) AS n_rows, count(DISTINCT row_in_file) AS n_lines
      FROM landed_lines GROUP BY batch_id, file_name)
WHERE n_rows > n_lines
"""

CURRENT_BRONZE_FILES_SQL = """
SELECT DISTINCT ON (file_name, row_in_file) l.*
FROM landed_lines l
JOIN (SELECT file_name, max(batch_id) AS batch_id FROM landed_lines GROUP BY file_name) m USING (file_name, batch_id)
"""
