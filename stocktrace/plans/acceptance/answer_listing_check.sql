-- The rows that each answer to the shortage question lists, against the report of its window.
WITH windows AS (
    SELECT suite_id, (doc ->> '$.window.startInclusive')::TIMESTAMPTZ AS window_start,
           (doc ->> '$.window.endExclusive')::TIMESTAMPTZ AS window_end
    FROM (SELECT *, try_cast(suite_json AS JSON) AS doc FROM acceptance_suites)
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL
),
runs AS MATERIALIZED (
    SELECT row_number() OVER () AS run_no, log_id, case_id, repeat_no, scenario, actual,
           scenario IS NOT DISTINCT FROM 'replenished' AS after_receipts,
           coalesce(window_start, TIMESTAMPTZ '2026-09-14 00:00:00+00') AS window_start,
           coalesce(window_end, TIMESTAMPTZ '2026-09-21 00:00:00+00') AS window_end
    FROM logged_runs
    LEFT JOIN (SELECT log_id, suite_id FROM run_logs) USING (log_id)
    LEFT JOIN windows USING (suite_id)
    WHERE case_id IN ('listing', 'shortages')
),
received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
report AS (
    SELECT after_receipts, due_at, [order_id, order_line_id, product_id, supplier_id] AS ids,
           requested_qty - allocated_qty - if(after_receipts, coalesce(qty, 0), 0) AS quantity
    FROM (SELECT *, unnest([false, true]) AS after_receipts FROM order_lines)
    LEFT JOIN received USING (order_line_id)
    JOIN sales_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN suppliers USING (supplier_id)
    WHERE status = 'Open' AND quantity > 0
),
listed AS (
    SELECT run_no, regexp_extract_all(piece, '[A-Z0-9]+') AS fields
    FROM (SELECT run_no, unnest(string_split(actual, chr(10))) AS piece FROM runs)
    WHERE regexp_full_match(replace(piece, chr(11), ' '),
        '\s*O\d+\s*\|\s*OL\d+\s*\|\s*P\d+\s*\|\s*S\d+\s*\|\s*\d{1,18}\s*')
),
sides AS (
    SELECT run_no, count(*) FILTER (is_listed) AS listed,
           count(*) FILTER (NOT is_listed) AS reported
    FROM (
        SELECT run_no, fields[1:4] AS ids, fields[5]::BIGINT AS quantity, true AS is_listed
        FROM listed
        UNION ALL
        SELECT run_no, ids, quantity, false
        FROM runs JOIN report USING (after_receipts)
        WHERE due_at >= window_start AND due_at < window_end
    )
    GROUP BY run_no, ids, quantity
)
SELECT log_id, case_id, repeat_no, scenario,
       coalesce(sum(listed), 0)::BIGINT AS listed_rows,
       coalesce(sum(reported), 0)::BIGINT AS report_rows,
       sum(greatest(reported - listed, 0))::BIGINT AS missing_rows,
       sum(greatest(listed - reported, 0))::BIGINT AS unexpected_rows,
       CASE WHEN listed_rows + report_rows > 0 THEN missing_rows + unexpected_rows = 0 END AS passed
FROM runs LEFT JOIN sides USING (run_no)
GROUP BY run_no, log_id, case_id, repeat_no, scenario
