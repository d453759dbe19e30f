-- Each supplier's three products with the most units short in the reporting week.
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
per_product AS (
    SELECT product_id, sum(qty)::BIGINT AS shortage_qty,
           count(DISTINCT order_id) AS short_orders, min(due_at) AS first_due_at
    FROM shortages
    WHERE due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
    GROUP BY 1
)
SELECT supplier_id,
       (row_number() OVER (PARTITION BY supplier_id
            ORDER BY shortage_qty DESC, first_due_at, product_id))::INT AS product_rank,
       product_id, shortage_qty, short_orders, first_due_at
FROM per_product JOIN main_suppliers USING (product_id)
QUALIFY product_rank <= 3
