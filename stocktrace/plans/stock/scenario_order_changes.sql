-- Each order's shortage in the reporting week, before and after the receipts.
WITH received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
due_orders AS (
    SELECT order_id FROM sales_orders
    WHERE status = 'Open'
      AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
),
per_order AS (
    SELECT order_id, sum(greatest(requested_qty - allocated_qty, 0))::BIGINT AS initial_qty,
           sum(greatest(requested_qty - allocated_qty - coalesce(qty, 0), 0))::BIGINT
               AS replenished_qty
    FROM order_lines SEMI JOIN due_orders USING (order_id) LEFT JOIN received USING (order_line_id)
    GROUP BY 1
)
SELECT *, CASE WHEN replenished_qty = 0 THEN 'resolved' WHEN initial_qty = 0 THEN 'new'
               WHEN replenished_qty < initial_qty THEN 'reduced'
               WHEN replenished_qty > initial_qty THEN 'worse' ELSE 'unchanged' END AS effect
FROM per_order WHERE initial_qty > 0 OR replenished_qty > 0
