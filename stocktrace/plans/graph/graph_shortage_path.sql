-- The distinct paths from an open order through a short line to its supplier.
WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT DISTINCT o.order_id, l.order_line_id, p.product_id, s.supplier_id,
       l.requested_qty - l.allocated_qty AS shortage_qty
FROM sales_orders o
JOIN lines contains_line ON contains_line.order_id = o.order_id
JOIN lines l ON l.order_line_id = contains_line.order_line_id
JOIN lines refers_to ON refers_to.order_line_id = l.order_line_id
JOIN products p ON p.product_id = refers_to.product_id
JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE status = 'Open' AND l.requested_qty > l.allocated_qty
  AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
  AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
