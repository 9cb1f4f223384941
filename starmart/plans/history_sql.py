"""Reference SQL (DuckDB dialect) for the jobs on changes over the landings.

Each state of silver is rebuilt from all landings up to its time.
"""

from starmart.plans.landing_sql import CLEANED_LANDED

_WINNERS = f"""
{CLEANED_LANDED},
winners AS (
  SELECT * FROM cleaned WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, sales_order_number, line_number
                             ORDER BY file_name DESC, row_in_file DESC) = 1)
"""

SILVER_CHANGE_FEED_SQL = f"""
WITH {_WINNERS},
before AS (
  SELECT w.batch_id AS at, p.batch_id AS was, w.sales_order_number, w.line_number
  FROM winners w ASOF LEFT JOIN winners p
    ON w.sales_order_number = p.sales_order_number AND w.line_number = p.line_number AND w.batch_id > p.batch_id),
copies AS (SELECT sales_order_number, line_number, count(*) AS n FROM silver_current GROUP BY ALL),
old_rows AS (
  SELECT b.at, p.sales_order_number, p.line_number, p.customer_name, p.customer_email, p.product_name, p.quantity,
    p.unit_price, p.tax_amount, p.order_date, p.gross_amount, coalesce(c.n, 1) AS n
  FROM before b JOIN winners p
    ON p.batch_id = b.was AND p.sales_order_number = b.sales_order_number AND p.line_number = b.line_number
  LEFT JOIN copies c ON c.sales_order_number = p.sales_order_number AND c.line_number = p.line_number
  UNION ALL
  SELECT b.at, s.sales_order_number, s.line_number, s.customer_name, s.customer_email, s.product_name, s.quantity,
    s.unit_price, s.tax_amount, s.order_date, s.gross_amount, 1
  FROM before b JOIN silver_current s
    ON b.was IS NULL AND s.sales_order_number = b.sales_order_number AND s.line_number = b.line_number),
compared AS (
  SELECT w.batch_id, w.sales_order_number, w.line_number, count(o.at) AS old_count,
    coalesce(bool_or(w.customer_name IS DISTINCT FROM o.customer_name OR w.customer_email IS DISTINCT FROM o.customer_email
      OR w.product_name IS DISTINCT FROM o.product_name OR w.quantity IS DISTINCT FROM o.quantity
      OR w.unit_price IS DISTINCT FROM o.unit_price OR w.tax_amount IS DISTINCT FROM o.tax_amount
      OR w.order_date IS DISTINCT FROM o.order_date OR w.gross_amount IS DISTINCT FROM o.gross_amount), true) AS differs,
    coalesce(any_value(w.gross_amount), 0) * greatest(coalesce(sum(o.n), 1), 1) - coalesce(sum(o.gross_amount * o.n), 0) AS moved
  FROM winners w LEFT JOIN old_rows o
    ON o.at = w.batch_id AND o.sales_order_number = w.sales_order_number AND o.line_number = w.line_number
  GROUP BY ALL)
SELECT batch_id, sales_order_number, line_number, CASE WHEN old_count = 0 THEN 'insert' ELSE 'update' END AS change_type,
  CAST(moved AS DECIMAL(38,4)) AS sales_change
FROM compared WHERE differs
"""

SALES_RESTATEMENT_BY_MONTH_SQL = f"""
WITH {_WINNERS},
ends AS (
  SELECT CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS as_of_month, max(batch_id) AS last
  FROM landed_lines GROUP BY ALL),
newest AS (
  SELECT e.as_of_month, w.sales_order_number, w.line_number, w.order_date, w.gross_amount
  FROM ends e JOIN winners w ON w.batch_id <= e.last
  QUALIFY row_number() OVER (PARTITION BY e.as_of_month, w.sales_order_number, w.line_number ORDER BY w.batch_id DESC) = 1),
state AS (
  SELECT e.as_of_month, CASE WHEN n.as_of_month IS NULL THEN s.order_date ELSE n.order_date END AS order_date,
    CASE WHEN n.as_of_month IS NULL THEN s.gross_amount ELSE n.gross_amount END AS gross_amount
  FROM ends e CROSS JOIN silver_current s LEFT JOIN newest n
    ON n.as_of_month = e.as_of_month AND n.sales_order_number = s.sales_order_number AND n.line_number = s.line_number
  UNION ALL
  SELECT as_of_month, order_date, gross_amount FROM newest n
  WHERE NOT EXISTS (SELECT 1 FROM silver_current s
                    WHERE s.sales_order_number = n.sales_order_number AND s.line_number = n.line_number))
SELECT as_of_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS line_count,
  CAST(sum(gross_amount) AS DECIMAL(38,4)) AS sales_amount
FROM state GROUP BY 1, 2
"""

BUILD_CUSTOMER_HISTORY_SQL = f"""
WITH {CLEANED_LANDED},
named AS (
  SELECT * FROM cleaned
  WHERE sales_order_number IS NOT NULL AND line_number IS NOT NULL AND customer_email IS NOT NULL AND customer_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_email, batch_id ORDER BY file_name DESC, row_in_file DESC) = 1),
begun AS (
  SELECT * FROM named
  QUALIFY customer_name IS DISTINCT FROM lag(customer_name) OVER (PARTITION BY customer_email ORDER BY batch_id))
SELECT customer_email, CAST(row_number() OVER later AS INT) AS version, customer_name, landed_at AS valid_from,
  lead(landed_at) OVER later AS valid_to, lead(batch_id) OVER later IS NULL AS is_current
FROM begun WINDOW later AS (PARTITION BY customer_email ORDER BY batch_id)
"""

KEEP_SALES_REPORT_CURRENT_SQL = f"""
WITH {_WINNERS},
holding AS (SELECT DISTINCT sales_order_number, line_number, batch_id AS landing FROM winners),
states AS (
  -- Silver's rows of a line before each landing that holds it, and after it.
  SELECT l.landing, -1 AS sign, s.order_date, s.product_name, s.quantity, s.gross_amount
  FROM silver_current s JOIN (SELECT sales_order_number, line_number, min(landing) AS landing FROM holding GROUP BY ALL) l
    ON s.sales_order_number = l.sales_order_number AND s.line_number = l.line_number
  UNION ALL
  SELECT x.landing, x.sign * coalesce(c.n, 1), w.order_date, w.product_name, w.quantity, w.gross_amount
  FROM winners w
  JOIN (SELECT landing, 1 AS sign, landing AS was, sales_order_number, line_number FROM holding
        UNION ALL
        SELECT a.landing, -1, b.landing, a.sales_order_number, a.line_number
        FROM holding a ASOF JOIN holding b
          ON a.sales_order_number = b.sales_order_number AND a.line_number = b.line_number AND a.landing > b.landing) x
    ON x.was = w.batch_id AND x.sales_order_number = w.sales_order_number AND x.line_number = w.line_number
  LEFT JOIN (SELECT sales_order_number, line_number, count(*) AS n FROM silver_current GROUP BY ALL) c
    ON c.sales_order_number = w.sales_order_number AND c.line_number = w.line_number),
moves AS (
  SELECT landing, CAST(date_trunc('month', order_date) AS DATE) AS order_month, product_name, sum(sign) AS line_count,
    sum(sign * coalesce(quantity, 0)) AS quantity, sum(sign * coalesce(gross_amount, 0)) AS sales_amount
  FROM states GROUP BY ALL
  UNION ALL
  SELECT NULL, CAST(date_trunc('month', order_date) AS DATE), product_name, count(*), sum(coalesce(quantity, 0)), sum(coalesce(gross_amount, 0))
  FROM silver_current GROUP BY ALL)
SELECT order_month, product_name, CAST(sum(line_count) AS BIGINT) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(sales_amount) AS DECIMAL(38,4)) AS sales_amount,
  max(landing) FILTER (line_count <> 0 OR quantity <> 0 OR sales_amount <> 0) AS last_batch
FROM moves GROUP BY order_month, product_name HAVING sum(line_count) > 0
"""
