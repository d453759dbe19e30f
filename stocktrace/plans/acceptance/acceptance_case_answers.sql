-- The true answers to the suites' supplier, shortage and status questions.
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
    SELECT *, nullif(regexp_extract(
        question, if(case_id LIKE 'supplier%', 'S[0-9]+', 'O[0-9]+')), '') AS subject_id
    FROM cases
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL
      AND regexp_matches(case_id, '^(supplier|short|status)')
),
questions AS (
    SELECT *, if(case_id LIKE 'supplier%',
        EXISTS (FROM suppliers WHERE supplier_id = subject_id),
        EXISTS (FROM sales_orders WHERE order_id = subject_id)) AS found
    FROM subjects
),
waiting AS (
    SELECT supplier_id, order_id, due_at
    FROM order_lines JOIN products USING (product_id) JOIN sales_orders USING (order_id)
    WHERE status = 'Open' AND requested_qty > allocated_qty
)
SELECT suite_id, case_no, case_id, subject_id, found, CASE
    WHEN NOT found THEN NULL
    WHEN case_id LIKE 'status%'
        THEN (SELECT min(status) FROM sales_orders WHERE order_id = subject_id)
    WHEN case_id LIKE 'short%' THEN (EXISTS (
        FROM order_lines WHERE order_id = subject_id AND requested_qty > allocated_qty))::VARCHAR
    ELSE (SELECT count(DISTINCT order_id) FROM waiting
          WHERE supplier_id = subject_id AND due_at >= window_start AND due_at < window_end
         )::VARCHAR
    END AS answer
FROM questions
