-- The size and the line totals of the stored graph before and after its refresh.
WITH received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty
    FROM (SELECT DISTINCT * FROM receipts) GROUP BY 1
),
replenished AS (
    SELECT l.* REPLACE (allocated_qty + coalesce(qty, 0) AS allocated_qty)
    FROM order_lines l LEFT JOIN received USING (order_line_id)
),
phases AS (
    SELECT unnest(['built', 'stale']) AS phase, sum(allocated_qty) AS allocated,
           count(*) FILTER (requested_qty > allocated_qty) AS short_lines
    FROM order_lines WHERE order_line_id IS NOT NULL
    UNION ALL
    SELECT 'refreshed', sum(allocated_qty), count(*) FILTER (requested_qty > allocated_qty)
    FROM replenished WHERE order_line_id IS NOT NULL
)
SELECT phase,
       (SELECT count(supplier_id) FROM suppliers) + (SELECT count(product_id) FROM products)
       + (SELECT count(inventory_id) FROM inventory) + (SELECT count(order_id) FROM sales_orders)
       + (SELECT count(order_line_id) FROM order_lines) AS vertex_count,
       (SELECT count(supplier_id || product_id) FROM products)
       + (SELECT count(product_id || inventory_id) FROM inventory)
       + (SELECT count(order_id || order_line_id) FROM order_lines)
       + (SELECT count(order_line_id || product_id) FROM order_lines) AS edge_count,
       coalesce(allocated, 0)::BIGINT AS allocated_total, short_lines
FROM phases
