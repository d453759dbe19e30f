-- Open shortages by due week, supplier and product, with subtotals.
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
weekly AS (
    SELECT *, date_trunc('week', timezone('UTC', due_at))::DATE AS week_start
    FROM shortages JOIN main_suppliers USING (product_id) WHERE due_at IS NOT NULL
)
SELECT CASE grouping(week_start, supplier_id, product_id)
           WHEN 0 THEN 'product' WHEN 1 THEN 'supplier' WHEN 3 THEN 'week' ELSE 'total'
       END AS grain,
       week_start, supplier_id, product_id, count(*) AS short_lines,
       count(DISTINCT order_id) AS short_orders, coalesce(sum(qty), 0)::BIGINT AS shortage_qty
FROM weekly
GROUP BY ROLLUP (week_start, supplier_id, product_id)
