-- The verdict on each receipt, with the running total for its line.
WITH running AS (
    SELECT receipt_id, order_line_id, qty, copies,
           CASE WHEN order_line_id IS NOT NULL THEN coalesce(sum(qty) OVER (
               PARTITION BY order_line_id ORDER BY received_at NULLS LAST, receipt_id), 0)
           END::BIGINT AS running_qty
    FROM (SELECT *, count(*) AS copies FROM receipts GROUP BY ALL)
),
lines AS (
    SELECT order_line_id, max(requested_qty - allocated_qty) AS lacking,
           bool_or(order_id IN (SELECT order_id FROM sales_orders WHERE status = 'Open')) AS is_open
    FROM order_lines GROUP BY 1
)
SELECT r.*, CASE
    WHEN coalesce(qty, 0) = 0 THEN 'no_quantity'
    WHEN l.order_line_id IS NULL THEN 'unknown_line'
    WHEN is_open IS NOT TRUE THEN 'not_open'
    WHEN qty < 0 THEN 'correction'
    WHEN running_qty > coalesce(lacking, 0) THEN 'excess'
    ELSE 'ok' END AS verdict
FROM running r LEFT JOIN lines l ON l.order_line_id = r.order_line_id
