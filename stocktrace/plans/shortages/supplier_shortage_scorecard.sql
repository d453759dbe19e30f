-- Each supplier's open lines and shortages in the reporting week, with its rank.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
main_suppliers AS (
    SELECT product_id, min(supplier_id) AS supplier_id
    FROM products WHERE supplier_id IS NOT NULL GROUP BY 1
),
lines AS (
    SELECT supplier_id, order_id, product_id, greatest(requested_qty - allocated_qty, 0) AS qty
    FROM order_lines JOIN open_orders USING (order_id) JOIN main_suppliers USING (product_id)
    WHERE due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
),
cards AS (
    SELECT supplier_id, count(qty) AS line_count, count(*) FILTER (qty > 0) AS short_lines,
           count(DISTINCT order_id) FILTER (qty > 0) AS short_orders,
           count(DISTINCT product_id) FILTER (qty > 0) AS short_products,
           coalesce(sum(qty), 0)::BIGINT AS shortage_qty
    FROM (SELECT DISTINCT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
    LEFT JOIN lines USING (supplier_id)
    GROUP BY 1
)
SELECT *, short_lines / nullif(line_count, 0) AS short_share,
       rank() OVER (ORDER BY shortage_qty DESC) AS shortage_rank
FROM cards
