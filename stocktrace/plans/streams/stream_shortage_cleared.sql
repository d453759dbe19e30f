-- The receipt that first covers each short line, once all have arrived.
WITH counted AS (
    SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL AND received_at IS NOT NULL
),
shortages AS (
    SELECT order_line_id, max(requested_qty - allocated_qty) AS shortage_qty
    FROM order_lines WHERE requested_qty > allocated_qty GROUP BY 1
),
running AS (
    SELECT *, sum(qty) OVER (PARTITION BY order_line_id) AS in_all,
           sum(qty) OVER (PARTITION BY order_line_id ORDER BY received_at, receipt_id) AS so_far
    FROM counted
)
SELECT order_line_id, shortage_qty, receipt_id, received_at AS cleared_at,
       in_all >= shortage_qty AS still_clear
FROM running JOIN shortages USING (order_line_id)
WHERE so_far >= shortage_qty
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY received_at, receipt_id) = 1
