-- What to reorder, from whom and by when.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
stock AS (
    SELECT product_id, sum(on_hand_qty) AS stock_qty FROM inventory GROUP BY 1
),
main_suppliers AS (
    SELECT product_id, min(supplier_id) AS supplier_id
    FROM products WHERE supplier_id IS NOT NULL GROUP BY 1
),
demand AS (
    SELECT product_id, due_at, requested_qty AS qty
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE requested_qty > 0 AND product_id IS NOT NULL AND due_at IS NOT NULL
),
lead_times AS (
    SELECT supplier_id, max(lead_time_days) AS lead_time_days
    FROM suppliers WHERE lead_time_days BETWEEN 0 AND 3650 GROUP BY 1
),
running AS (
    SELECT product_id, due_at,
           sum(qty) OVER (PARTITION BY product_id ORDER BY due_at) - greatest(stock_qty, 0) AS gap
    FROM demand LEFT JOIN stock USING (product_id)
),
needs AS (
    SELECT product_id, max(gap)::BIGINT AS reorder_qty, min(due_at) AS needed_at
    FROM running WHERE gap > 0 GROUP BY 1
)
SELECT product_id, reorder_qty, needed_at, supplier_id, lead_time_days,
       needed_at - to_hours(24 * lead_time_days) AS order_by_at,
       order_by_at < TIMESTAMPTZ '2026-09-14 00:00:00+00' AS urgent
FROM needs LEFT JOIN main_suppliers USING (product_id) LEFT JOIN lead_times USING (supplier_id)
