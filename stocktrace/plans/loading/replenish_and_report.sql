-- The shortage report after all receipts are applied.
WITH received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
replenished AS (
    SELECT l.* REPLACE (allocated_qty + coalesce(qty, 0) AS allocated_qty)
    FROM order_lines l LEFT JOIN received USING (order_line_id)
)
SELECT order_id, order_line_id, product_id, supplier_id,
       requested_qty - allocated_qty AS shortage_qty
FROM sales_orders
JOIN replenished USING (order_id)
JOIN products USING (product_id)
JOIN suppliers USING (supplier_id)
WHERE status = 'Open' AND requested_qty > allocated_qty
  AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
  AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
