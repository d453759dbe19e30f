-- The verdict on each row of the shortage tables in logged answers.
WITH received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
replenished AS (
    SELECT l.* REPLACE (allocated_qty + coalesce(qty, 0) AS allocated_qty)
    FROM order_lines l LEFT JOIN received USING (order_line_id)
),
lines AS (
    SELECT false AS after_receipts, * FROM order_lines
    UNION ALL
    SELECT true, * FROM replenished
),
pieces AS (
    SELECT *, string_split(piece, ' | ') AS fields
    FROM (SELECT *, unnest(string_split(actual, chr(10))) AS piece FROM logged_runs)
    WHERE regexp_full_match(piece, 'O\d+ \| OL\d+ \| P\d+ \| S\d+ \| \d{1,18}')
),
claims AS (
    SELECT DISTINCT log_id, case_id, repeat_no, scenario, fields[1] AS order_id,
           fields[2] AS order_line_id, fields[3] AS product_id, fields[4] AS supplier_id,
           fields[5]::BIGINT AS claimed_qty
    FROM pieces
)
SELECT c.*, CASE
    WHEN NOT EXISTS (FROM order_lines l WHERE l.order_line_id = c.order_line_id) THEN 'unknown_line'
    WHEN NOT EXISTS (
        FROM order_lines l WHERE l.order_line_id = c.order_line_id
            AND l.order_id = c.order_id AND l.product_id = c.product_id)
      OR NOT EXISTS (
        FROM products p WHERE p.product_id = c.product_id AND p.supplier_id = c.supplier_id)
        THEN 'wrong_link'
    WHEN NOT EXISTS (
        FROM lines l WHERE l.order_line_id = c.order_line_id
            AND l.order_id = c.order_id AND l.product_id = c.product_id
            AND l.after_receipts = (c.scenario = 'replenished')
            AND requested_qty - allocated_qty = claimed_qty)
        THEN 'wrong_quantity'
    ELSE 'confirmed' END AS verdict
FROM claims c
