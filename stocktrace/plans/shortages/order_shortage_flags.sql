-- Whether each order has a short line.
SELECT o.order_id, count(l.order_id) AS line_count,
       count(*) FILTER (requested_qty > allocated_qty) AS short_lines,
       short_lines > 0 AS has_shortage
FROM (SELECT DISTINCT order_id FROM sales_orders WHERE order_id IS NOT NULL) o
LEFT JOIN order_lines l ON l.order_id = o.order_id
GROUP BY 1
