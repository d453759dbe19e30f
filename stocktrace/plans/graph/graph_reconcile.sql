-- The shortages that only the stale graph or only the replenished tables report.
WITH lines AS (SELECT DISTINCT * FROM order_lines),
received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
replenished AS (
    SELECT l.* REPLACE (allocated_qty + coalesce(qty, 0) AS allocated_qty)
    FROM order_lines l LEFT JOIN received USING (order_line_id)
),
by_graph AS (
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
),
by_tables AS (
    SELECT order_id, order_line_id, product_id, supplier_id,
           requested_qty - allocated_qty AS shortage_qty
    FROM sales_orders
    JOIN replenished USING (order_id)
    JOIN products USING (product_id)
    JOIN suppliers USING (supplier_id)
    WHERE status = 'Open' AND requested_qty > allocated_qty
      AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
)
SELECT 'graph_only' AS side, * FROM (FROM by_graph EXCEPT FROM by_tables)
UNION ALL
SELECT 'tables_only', * FROM (FROM by_tables EXCEPT FROM by_graph)
