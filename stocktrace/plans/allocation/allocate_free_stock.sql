-- The free stock that each short open line is granted, earliest due first.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
stock AS (
    SELECT product_id, sum(on_hand_qty) AS stock_qty FROM inventory GROUP BY 1
),
allocations AS (
    SELECT product_id, coalesce(sum(allocated_qty), 0) AS held
    FROM order_lines
    WHERE product_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM sales_orders WHERE status = 'Open')
    GROUP BY 1
),
free AS (
    SELECT product_id, greatest(coalesce(stock_qty, 0) - held, 0) AS free_qty
    FROM allocations LEFT JOIN stock USING (product_id)
),
shortages AS (
    SELECT order_id, order_line_id, product_id, due_at, requested_qty - allocated_qty AS qty
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE requested_qty > allocated_qty
)
SELECT product_id, order_id, order_line_id, due_at, qty AS shortage_qty,
       least(qty, greatest(free_qty - (sum(qty) OVER queue - qty), 0))::BIGINT AS granted_qty
FROM shortages JOIN free USING (product_id)
WINDOW queue AS (
    PARTITION BY product_id ORDER BY due_at NULLS LAST, order_id, order_line_id NULLS LAST, qty
    ROWS UNBOUNDED PRECEDING)
