-- The shortage report, which storing the tables must not change.
SELECT order_id, order_line_id, product_id, supplier_id,
       requested_qty - allocated_qty AS shortage_qty
FROM sales_orders
JOIN order_lines USING (order_id)
JOIN products USING (product_id)
JOIN suppliers USING (supplier_id)
WHERE status = 'Open' AND requested_qty > allocated_qty
  AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
  AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
