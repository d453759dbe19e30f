"""DuckDB reference queries for the deterministic columns in each model's output."""

LABELLED_LINES_SQL = """
SELECT order_line_id, order_id, product_id, requested_qty,
       requested_qty > allocated_qty AS is_short,
       due_at < TIMESTAMPTZ '2026-09-14 00:00:00+00' AS is_past
FROM order_lines
JOIN (SELECT order_id, min(due_at) AS due_at FROM sales_orders GROUP BY 1) USING (order_id)
WHERE due_at IS NOT NULL AND product_id IS NOT NULL AND allocated_qty IS NOT NULL
  AND requested_qty > 0
"""

DEMAND_TOTALS_SQL = """
WITH demand AS (
    SELECT product_id, requested_qty AS qty, due_date - DATE '2026-09-14' AS day
    FROM order_lines JOIN (
        SELECT order_id, timezone('UTC', min(due_at))::DATE AS due_date
        FROM sales_orders WHERE status IN ('Open', 'Closed') GROUP BY 1
    ) USING (order_id)
    WHERE product_id IS NOT NULL AND requested_qty > 0
)
SELECT product_id, (sum(qty) FILTER (day BETWEEN -84 AND -1))::BIGINT AS history_qty,
       coalesce(sum(qty) FILTER (day BETWEEN -7 AND -1), 0)::BIGINT AS last_week_qty,
       coalesce(sum(qty) FILTER (day BETWEEN 0 AND 6), 0)::BIGINT AS actual_qty
FROM demand GROUP BY 1 HAVING history_qty > 0
"""

SUPPLIER_PROFILES_SQL = """
SELECT supplier_id, lead_time_days, count(*) AS line_count,
       count(*) FILTER (requested_qty > allocated_qty) / count(*) AS short_share
FROM order_lines
JOIN (SELECT product_id, min(supplier_id) AS supplier_id FROM products GROUP BY 1)
    USING (product_id)
JOIN (
    SELECT supplier_id, max(lead_time_days) AS lead_time_days
    FROM suppliers WHERE lead_time_days >= 0 GROUP BY 1
) USING (supplier_id)
GROUP BY 1, 2
"""
