-- Each supplier request's shortages within its own window.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
shortages AS (
    SELECT order_id, order_line_id, product_id, due_at, requested_qty - allocated_qty AS qty
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE requested_qty > allocated_qty
),
supplied AS (
    SELECT * FROM shortages
    JOIN (SELECT DISTINCT product_id, supplier_id FROM products) USING (product_id)
),
asked AS (
    SELECT request_id, entity_id AS supplier_id,
           if(r.window_start IS NULL OR r.window_end IS NULL,
              TIMESTAMPTZ '2026-09-14 00:00:00+00', r.window_start) AS window_start,
           if(r.window_start IS NULL OR r.window_end IS NULL,
              TIMESTAMPTZ '2026-09-21 00:00:00+00', r.window_end) AS window_end,
           EXISTS (FROM suppliers s WHERE s.supplier_id = entity_id) AS found
    FROM lookup_requests r WHERE entity_label = 'Suppliers'
)
SELECT a.*,
       CASE WHEN found THEN count(qty) END AS short_lines,
       CASE WHEN found THEN count(DISTINCT order_id) END AS short_orders,
       CASE WHEN found THEN coalesce(sum(qty), 0) END::BIGINT AS shortage_qty
FROM asked a
LEFT JOIN supplied s
  ON s.supplier_id = a.supplier_id AND due_at >= window_start AND due_at < window_end
GROUP BY request_id, a.supplier_id, window_start, window_end, found
