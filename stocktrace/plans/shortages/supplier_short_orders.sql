-- The open orders of the reporting week that are short on each asked supplier.
WITH asked AS (
    SELECT DISTINCT supplier_id FROM suppliers
    WHERE supplier_id IN (SELECT entity_id FROM lookup_requests WHERE entity_label = 'Suppliers')
)
SELECT DISTINCT supplier_id, order_id
FROM asked
JOIN products USING (supplier_id)
JOIN order_lines USING (product_id)
JOIN sales_orders USING (order_id)
WHERE status = 'Open' AND requested_qty > allocated_qty
  AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
  AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
