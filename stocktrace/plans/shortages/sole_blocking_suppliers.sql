-- The open orders that are short on each supplier, and on no other.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
main_suppliers AS (
    SELECT product_id, min(supplier_id) AS supplier_id
    FROM products WHERE supplier_id IS NOT NULL GROUP BY 1
),
shortages AS (
    SELECT order_id, order_line_id, product_id, due_at, requested_qty - allocated_qty AS qty
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE requested_qty > allocated_qty
),
blocks AS (
    SELECT *, count(*) OVER (PARTITION BY order_id)
            = count(*) OVER (PARTITION BY order_id, supplier_id) AS is_sole
    FROM shortages LEFT JOIN main_suppliers USING (product_id)
)
SELECT supplier_id, count(DISTINCT order_id) AS short_orders,
       count(DISTINCT order_id) FILTER (is_sole) AS sole_orders,
       coalesce(sum(qty) FILTER (is_sole), 0)::BIGINT AS sole_shortage_qty
FROM blocks WHERE supplier_id IS NOT NULL GROUP BY 1
