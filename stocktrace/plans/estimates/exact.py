"""DuckDB reference queries that compute exact values for testing the estimates."""

SUPPLIER_EXPOSURE_SQL = """
SELECT supplier_id, count(*), count(DISTINCT order_id),
       count(DISTINCT order_id) FILTER (requested_qty > allocated_qty)
FROM order_lines JOIN (SELECT DISTINCT product_id, supplier_id FROM products) USING (product_id)
WHERE order_id IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY 1
"""

SHORT_LINES_BY_PRODUCT_SQL = """
SELECT product_id, count(*) FROM order_lines
WHERE product_id IS NOT NULL AND requested_qty > allocated_qty
GROUP BY 1 ORDER BY 2 DESC, 1
"""

DATED_SHORTAGES_SQL = """
SELECT order_id, product_id, requested_qty - allocated_qty AS qty, due_date
FROM order_lines JOIN (
    SELECT order_id, timezone('UTC', min(due_at))::DATE AS due_date
    FROM sales_orders WHERE status = 'Open' AND due_at IS NOT NULL GROUP BY 1
) USING (order_id)
WHERE requested_qty > allocated_qty
"""

WEEKLY_SHORTAGES_SQL = f"""
SELECT date_trunc('week', due_date)::DATE, list(qty ORDER BY qty)
FROM ({DATED_SHORTAGES_SQL}) GROUP BY 1
"""

ROLLING_SHORTAGES_SQL = f"""
SELECT start_date, count(*), count(DISTINCT order_id), count(DISTINCT product_id)
FROM (SELECT *, due_date - unnest(range(7))::INT AS start_date FROM ({DATED_SHORTAGES_SQL}))
WHERE product_id IS NOT NULL
GROUP BY 1
"""
