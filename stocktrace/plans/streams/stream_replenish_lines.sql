-- The lines that have had receipts, once all have arrived.
WITH received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, count(*) AS receipt_count,
           max(received_at) AS last_received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
replenished AS (
    SELECT * REPLACE (allocated_qty + qty AS allocated_qty)
    FROM order_lines JOIN received USING (order_line_id)
)
SELECT order_line_id, requested_qty, allocated_qty,
       CASE WHEN requested_qty < allocated_qty THEN 0 ELSE requested_qty - allocated_qty END
           AS shortage_qty,
       receipt_count, last_received_at
FROM replenished
