-- The cases that each log is to run, or why it is refused.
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
offered AS (
    SELECT suite_id, case_no, case_id, question FROM cases WHERE case_id <> 'access'
    QUALIFY row_number() OVER (PARTITION BY suite_id, case_id ORDER BY case_no) = 1
),
rejected AS (
    SELECT DISTINCT log_id, case_id
    FROM (SELECT log_id, suite_id, unnest(wanted_cases) AS case_id FROM run_logs)
    ANTI JOIN offered USING (suite_id, case_id)
),
selected AS (
    SELECT * FROM run_logs ANTI JOIN rejected USING (log_id) JOIN offered USING (suite_id)
    WHERE coalesce(len(wanted_cases), 0) = 0 OR list_contains(wanted_cases, case_id)
)
SELECT log_id,
       CASE WHEN suite_id NOT IN (SELECT suite_id FROM suites) THEN 'no_suite'
            WHEN log_id IN (SELECT log_id FROM rejected) THEN 'refused' ELSE 'ok' END AS outcome,
       coalesce(chosen, []) AS case_ids,
       coalesce(CASE WHEN suite_id IN (SELECT suite_id FROM suites) THEN unavailable END, [])
           AS rejected_ids
FROM run_logs
LEFT JOIN (
    SELECT log_id, list(case_id ORDER BY case_no) AS chosen FROM selected GROUP BY 1
) USING (log_id)
LEFT JOIN (
    SELECT log_id, list(case_id ORDER BY case_id) AS unavailable
    FROM rejected WHERE case_id IS NOT NULL GROUP BY 1
) USING (log_id)
