-- Products ranked and classed by their cumulative share of all open shortage.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
shortages AS (
    SELECT order_id, order_line_id, product_id, due_at, requested_qty - allocated_qty AS qty
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE requested_qty > allocated_qty
),
per_product AS (
    SELECT product_id, sum(qty)::BIGINT AS shortage_qty
    FROM shortages WHERE product_id IS NOT NULL GROUP BY 1
),
ranked AS (
    SELECT *, row_number() OVER ranking AS product_rank,
           (sum(shortage_qty) OVER ranking)::BIGINT AS cumulative_qty
    FROM per_product
    WINDOW ranking AS (ORDER BY shortage_qty DESC, product_id)
)
SELECT *, CASE
    WHEN (cumulative_qty - shortage_qty)::HUGEINT * 100 < 80 * sum(shortage_qty) OVER () THEN 'A'
    WHEN (cumulative_qty - shortage_qty)::HUGEINT * 100 < 95 * sum(shortage_qty) OVER () THEN 'B'
    ELSE 'C' END AS abc_class
FROM ranked
