-- The order lines after all receipts are applied.
WITH received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
replenished AS (
    SELECT l.* REPLACE (allocated_qty + coalesce(qty, 0) AS allocated_qty)
    FROM order_lines l LEFT JOIN received USING (order_line_id)
),
actual AS (
    SELECT * REPLACE (
        CASE WHEN requested_qty < allocated_qty THEN 0 ELSE requested_qty - allocated_qty END
        AS shortage_qty)
    FROM replenished
)
SELECT a.*, coalesce(qty, 0) AS received_qty
FROM actual a LEFT JOIN received USING (order_line_id)
