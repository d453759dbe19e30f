-- What each open order must give back for its product's stock to suffice.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
stock AS (
    SELECT product_id, sum(on_hand_qty) AS stock_qty FROM inventory GROUP BY 1
),
holdings AS (
    SELECT product_id, order_id, due_at, sum(allocated_qty)::BIGINT AS held_qty
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE allocated_qty > 0 AND product_id IS NOT NULL GROUP BY ALL
),
kept AS (
    SELECT h.*, least(held_qty, greatest(
        greatest(stock_qty, 0) - (sum(held_qty) OVER queue - held_qty), 0))::BIGINT AS kept_qty
    FROM holdings h LEFT JOIN stock USING (product_id)
    WINDOW queue AS (PARTITION BY product_id ORDER BY due_at NULLS LAST, order_id)
)
SELECT *, held_qty - kept_qty AS released_qty FROM kept WHERE held_qty > kept_qty
