-- Open orders and their shortages by age band.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
per_order AS (
    SELECT o.order_id, timezone('UTC', due_at)::DATE - DATE '2026-09-14' AS age,
           count(l.order_id) AS lines, sum(greatest(requested_qty - allocated_qty, 0)) AS qty
    FROM open_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
    WHERE o.order_id IS NOT NULL GROUP BY 1, 2
)
SELECT CASE WHEN age IS NULL THEN 'undated' WHEN age < -28 THEN 'past_over_28'
            WHEN age <= -8 THEN 'past_8_28' WHEN age < 0 THEN 'past_1_7'
            WHEN age < 7 THEN 'window' ELSE 'later' END AS age_band,
       count(*) AS order_count, count(*) FILTER (lines = 0) AS empty_orders,
       count(*) FILTER (qty > 0) AS short_orders, sum(qty)::BIGINT AS shortage_qty,
       avg((qty = 0)::INT) FILTER (lines > 0) AS complete_share
FROM per_order GROUP BY 1
