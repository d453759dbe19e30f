-- Each product's stock against its open demand.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
stock AS (
    SELECT product_id, sum(on_hand_qty) AS stock_qty FROM inventory GROUP BY 1
),
totals AS (
    SELECT product_id, count(order_id) AS open_lines,
           coalesce(sum(l.requested_qty), 0)::BIGINT AS requested_qty,
           coalesce(sum(l.allocated_qty), 0)::BIGINT AS allocated_qty,
           sum(greatest(l.requested_qty - l.allocated_qty, 0))::BIGINT AS shortage_qty,
           coalesce(min(stock_qty), 0)::BIGINT AS on_hand_qty
    FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)
    LEFT JOIN (FROM order_lines SEMI JOIN open_orders USING (order_id)) l USING (product_id)
    LEFT JOIN stock USING (product_id)
    GROUP BY 1
)
SELECT *, on_hand_qty - allocated_qty AS free_qty,
       greatest(least(shortage_qty, on_hand_qty - allocated_qty), 0) AS coverable_qty
FROM totals
