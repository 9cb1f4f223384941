"""Reference SQL (DuckDB dialect) for the jobs on products over time."""

SALES_ABOVE_LOWEST_PRICE_SQL = """
WITH lines AS (
  SELECT * FROM silver_current
  WHERE product_name IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL),
offers AS (SELECT product_name, unit_price, min(order_date) AS first, max(order_date) AS last FROM lines GROUP BY ALL),
priced AS (
  SELECT l.product_name, l.unit_price, l.quantity, (
    SELECT min(o.unit_price) FROM offers o
    WHERE o.product_name = l.product_name AND l.order_date BETWEEN o.first AND o.last) AS lowest
  FROM lines l)
SELECT product_name, count(DISTINCT unit_price) AS price_count, count(*) AS line_count,
  count(*) FILTER (unit_price > lowest) AS lines_above,
  CAST(sum(quantity * (unit_price - lowest)) AS DECIMAL(38,4)) AS overpaid_amount
FROM priced GROUP BY product_name
"""
