-- What each logged answer says about its order or supplier, against what the tables say.
WITH windows AS (
    SELECT suite_id, (doc ->> '$.window.startInclusive')::TIMESTAMPTZ AS window_start,
           (doc ->> '$.window.endExclusive')::TIMESTAMPTZ AS window_end
    FROM (SELECT *, try_cast(suite_json AS JSON) AS doc FROM acceptance_suites)
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL
),
received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
lacking AS (
    SELECT 'initial' AS scenario, order_id, product_id
    FROM order_lines WHERE requested_qty > allocated_qty
    UNION ALL
    SELECT 'replenished', order_id, product_id
    FROM order_lines LEFT JOIN received USING (order_line_id)
    WHERE requested_qty > allocated_qty + coalesce(qty, 0)
),
declared AS (
    SELECT suite_id, item ->> 'id' AS case_id,
           [json_type(item, '$.initial'), json_type(item, '$.replenished')] AS shapes,
           CASE WHEN list_contains(shapes, 'BOOLEAN') THEN 'short'
                WHEN list_contains(shapes, 'ARRAY') THEN 'supplier' END AS declared_kind
    FROM (
        SELECT suite_id, unnest(items) AS item, generate_subscripts(items, 1) AS case_no
        FROM (SELECT suite_id, json_extract(try_cast(suite_json AS JSON), '$.cases[*]') AS items
              FROM acceptance_suites)
    )
    QUALIFY row_number() OVER (PARTITION BY suite_id, case_id ORDER BY case_no) = 1
),
answers AS (
    SELECT log_id, suite_id, case_id, repeat_no, scenario,
           coalesce(declared_kind,
                    nullif(regexp_extract(case_id, '^(supplier|short|status)\b'), ''),
                    CASE WHEN regexp_matches(question, 'O[0-9]')
                          AND regexp_matches(question, '(?i)\b(status|state|stands?)\b')
                         THEN 'status' END) AS kind,
           if(kind = 'supplier', 'S[0-9]+', 'O[0-9]+') AS id_pattern,
           nullif(regexp_extract(question, id_pattern), '') AS subject_id,
           trim(regexp_replace(lower(actual), '[ \t\r\n]+', ' ', 'g')) AS answer,
           list_sort(list_distinct(regexp_extract_all(actual, '[A-Za-z0-9]+'))) AS words
    FROM logged_runs
    LEFT JOIN (SELECT log_id, suite_id FROM run_logs) USING (log_id)
    LEFT JOIN declared USING (suite_id, case_id)
),
readings AS (
    SELECT *, list_filter(words, lambda word: regexp_full_match(word, 'O[0-9]+')) AS orders,
           list_filter(words, lambda word: regexp_full_match(word, id_pattern)) AS peers,
           CASE WHEN subject_id IS NOT NULL AND scenario IN ('initial', 'replenished')
                 AND list_has_all([subject_id], peers) THEN kind END AS checked_kind,
           coalesce(regexp_matches(answer, if(kind = 'supplier',
               '\b((no such|no|unknown) supplier'
                   || '|s[0-9]+ (is |was )?(not found|unknown|does not exist))\b',
               '\b(no (such )?order|not found|does not exist|(cannot|can''t|could not) find)\b'
           )), false) AS says_absent
    FROM answers WHERE kind IS NOT NULL
),
claims AS (
    SELECT DISTINCT log_id, case_id, repeat_no, scenario, kind, subject_id, says_absent,
           CASE WHEN checked_kind = 'short' THEN NOT says_absent
               AND nullif(regexp_extract(answer, '^(yes|no)([,.!:;]|$)', 1), '') = 'yes'
           END AS flag,
           CASE WHEN checked_kind = 'supplier' AND if(len(orders) > 0,
               NOT says_absent AND NOT regexp_matches(answer,
                   '\b(no|not|never|cannot|without|neither|nor|except)\b|n''t\b|ません|ない'),
               says_absent OR regexp_matches(answer,
                   '^(none|nobody|nothing)[.!]?$|\bno (open |unfinished )?orders?\b'
                   || '|\b(none|nobody|nothing) (is |are )?wait|注文[はが](見当たりません|ありません)')
           ) THEN orders END AS ids,
           CASE WHEN checked_kind = 'status' THEN if(says_absent, 'not found',
               list_filter(['Open', 'Closed', 'Cancelled', 'Pending'],
                   lambda name: regexp_matches(answer, '\bis ' || lower(name) || '\b'))[1])
           END AS stated_status,
           coalesce(window_start, TIMESTAMPTZ '2026-09-14 00:00:00+00') AS window_start,
           coalesce(window_end, TIMESTAMPTZ '2026-09-21 00:00:00+00') AS window_end
    FROM readings LEFT JOIN windows USING (suite_id)
),
facts AS (
    SELECT *,
           if(kind = 'supplier', EXISTS (FROM suppliers WHERE supplier_id = subject_id),
              EXISTS (FROM sales_orders WHERE order_id = subject_id)) AS found,
           flag IS NULL AND ids IS NULL AND stated_status IS NULL AS is_unclear,
           EXISTS (FROM lacking l JOIN sales_orders USING (order_id)
                   WHERE l.scenario = c.scenario AND order_id = subject_id) AS is_short,
           (SELECT if(count(*) = 0, 'not found', min(status))
            FROM sales_orders WHERE order_id = subject_id) AS true_status,
           (SELECT list_sort(coalesce(list(DISTINCT order_id), []))
            FROM lacking l
            JOIN sales_orders USING (order_id)
            JOIN products USING (product_id)
            JOIN suppliers USING (supplier_id)
            WHERE l.scenario = c.scenario AND supplier_id = subject_id AND status = 'Open'
              AND due_at >= window_start AND due_at < window_end) AS waiting
    FROM claims c
)
SELECT log_id, case_id, repeat_no, scenario, subject_id,
       CASE WHEN is_unclear THEN NULL WHEN says_absent THEN 'not found'
            WHEN flag THEN 'short' WHEN NOT flag THEN 'not short'
            ELSE coalesce(len(ids) || ' orders', stated_status) END AS claimed,
       CASE WHEN is_unclear THEN NULL WHEN NOT found THEN 'not found'
            WHEN flag IS NOT NULL THEN if(is_short, 'short', 'not short')
            WHEN ids IS NOT NULL THEN len(waiting) || ' orders'
            WHEN stated_status IS NOT NULL THEN true_status END AS truth,
       CASE WHEN claimed IS NULL THEN 'unclear'
            WHEN claimed = truth AND coalesce(ids = waiting, true) THEN 'correct'
            ELSE 'wrong' END AS verdict
FROM facts
