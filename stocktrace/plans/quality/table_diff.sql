-- The multiset difference between the order lines before and after replenishment.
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
SELECT 'missing' AS side, *, count(*) AS copies
FROM (FROM order_lines EXCEPT ALL FROM actual) GROUP BY ALL
UNION ALL
SELECT 'unexpected' AS side, *, count(*) AS copies
FROM (FROM actual EXCEPT ALL FROM order_lines) GROUP BY ALL
