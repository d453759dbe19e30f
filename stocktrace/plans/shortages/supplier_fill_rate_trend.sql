-- Each supplier's allocated share of requested units, weekly and over four weeks.
WITH placed_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders
    WHERE status IN ('Open', 'Closed') AND due_at IS NOT NULL GROUP BY 1
),
main_suppliers AS (
    SELECT product_id, min(supplier_id) AS supplier_id
    FROM products WHERE supplier_id IS NOT NULL GROUP BY 1
),
weekly AS (
    SELECT supplier_id, date_trunc('week', timezone('UTC', due_at))::DATE AS week_start,
           sum(l.requested_qty)::BIGINT AS requested_qty,
           sum(l.allocated_qty)::BIGINT AS allocated_qty
    FROM order_lines l JOIN placed_orders USING (order_id) JOIN main_suppliers USING (product_id)
    WHERE l.requested_qty > 0 AND l.allocated_qty BETWEEN 0 AND l.requested_qty
    GROUP BY 1, 2
)
SELECT w.*, w.allocated_qty / w.requested_qty AS fill_rate,
       (SELECT sum(p.allocated_qty) / sum(p.requested_qty) FROM weekly p
        WHERE p.supplier_id = w.supplier_id
          AND p.week_start BETWEEN w.week_start - 21 AND w.week_start) AS fill_rate_4w
FROM weekly w
