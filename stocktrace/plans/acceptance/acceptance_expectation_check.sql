-- The orders that each case expects to be short, against those that are, per scenario.
WITH suites AS (
    SELECT suite_id, doc, (doc ->> '$.window.startInclusive')::TIMESTAMPTZ AS window_start,
           (doc ->> '$.window.endExclusive')::TIMESTAMPTZ AS window_end
    FROM (SELECT *, try_cast(suite_json AS JSON) AS doc FROM acceptance_suites)
    WHERE doc IS NOT NULL
),
cases AS (
    SELECT *, item ->> 'id' AS case_id, item ->> 'question' AS question
    FROM (
        SELECT suite_id, window_start, window_end, unnest(json_extract(doc, '$.cases[*]')) AS item,
               generate_subscripts(json_extract(doc, '$.cases[*]'), 1)::INT AS case_no
        FROM suites
    )
),
subjects AS (
    SELECT * REPLACE (
        if(window_end - window_start IS NULL, TIMESTAMPTZ '2026-09-14 00:00:00+00', window_start)
            AS window_start,
        if(window_end - window_start IS NULL, TIMESTAMPTZ '2026-09-21 00:00:00+00', window_end)
            AS window_end)
    FROM cases
),
received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
replenished AS (
    SELECT l.* REPLACE (allocated_qty + coalesce(qty, 0) AS allocated_qty)
    FROM order_lines l LEFT JOIN received USING (order_line_id)
),
lines AS (
    SELECT 'initial' AS scenario, * FROM order_lines
    UNION ALL
    SELECT 'replenished', * FROM replenished
),
checks AS (
    SELECT *, json_type(item, '$.' || scenario) AS shape,
           nullif(regexp_extract(question, if(shape = 'ARRAY', 'S[0-9]+', 'O[0-9]+')), '')
               AS subject_id
    FROM (SELECT *, unnest(['initial', 'replenished']) AS scenario FROM subjects)
),
sets AS (
    SELECT suite_id, case_no, scenario, subject_id,
           EXISTS (FROM sales_orders WHERE order_id = subject_id) AS found,
           if((item ->> ('$.' || scenario))::BOOLEAN, [coalesce(subject_id, '')], []) AS wanted,
           (SELECT coalesce(list(DISTINCT order_id), [])
            FROM lines l JOIN sales_orders USING (order_id)
            WHERE l.scenario = c.scenario AND order_id = subject_id
              AND requested_qty > allocated_qty) AS got
    FROM checks c WHERE shape = 'BOOLEAN'
    UNION ALL
    SELECT suite_id, case_no, scenario, subject_id,
           EXISTS (FROM suppliers WHERE supplier_id = subject_id),
           list_distinct((item -> ('$.' || scenario)) ->> '$[*]'),
           (SELECT coalesce(list(DISTINCT order_id), [])
            FROM lines l
            JOIN sales_orders USING (order_id)
            JOIN products USING (product_id)
            JOIN suppliers USING (supplier_id)
            WHERE l.scenario = c.scenario AND supplier_id = subject_id
              AND requested_qty > allocated_qty AND status = 'Open'
              AND due_at >= window_start AND due_at < window_end)
    FROM checks c WHERE shape = 'ARRAY'
)
SELECT suite_id, case_no, scenario, subject_id, found, len(wanted) AS expected_orders,
       len(got) AS actual_orders,
       expected_orders - len(list_intersect(wanted, got)) AS missing_orders,
       actual_orders - len(list_intersect(wanted, got)) AS unexpected_orders,
       found AND missing_orders = 0 AND unexpected_orders = 0 AS passed
FROM sets
