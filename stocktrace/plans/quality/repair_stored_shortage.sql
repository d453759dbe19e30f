-- The lines whose stored shortage is not the right one.
WITH repaired AS (
    SELECT order_line_id, requested_qty, allocated_qty, shortage_qty AS stored_qty,
           CASE WHEN requested_qty < allocated_qty THEN 0 ELSE requested_qty - allocated_qty END
               AS shortage_qty
    FROM order_lines
)
SELECT * FROM repaired WHERE stored_qty IS DISTINCT FROM shortage_qty
