-- The planned runs that are not logged yet.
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
),
planned AS (
    SELECT log_id, case_id, unnest(range(1, coalesce(repetitions, 3) + 1))::INT AS repeat_no,
           scenario, question
    FROM selected
)
SELECT log_id, case_id, repeat_no, question
FROM planned ANTI JOIN logged_runs USING (log_id, case_id, repeat_no)
