-- The open shortages left at the end of each day of the reporting week.
WITH days AS (
    SELECT DATE '2026-09-14' + n::INT AS day FROM range(7) AS t (n)
),
open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
received AS (
    SELECT day, order_line_id, sum(qty) AS units
    FROM days JOIN (SELECT DISTINCT * FROM receipts) ON timezone('UTC', received_at)::DATE <= day
    GROUP BY 1, 2
),
line_days AS (
    SELECT *, unnest((SELECT list(day) FROM days)) AS day
    FROM order_lines SEMI JOIN open_orders USING (order_id)
),
lacking AS (
    SELECT day, order_id, requested_qty - allocated_qty - coalesce(units, 0) AS qty
    FROM line_days LEFT JOIN received USING (day, order_line_id)
)
SELECT day AS as_of_date, count(qty) AS short_lines, count(DISTINCT order_id) AS short_orders,
       coalesce(sum(qty), 0)::BIGINT AS shortage_qty
FROM days LEFT JOIN (FROM lacking WHERE qty > 0) USING (day)
GROUP BY 1
