-- How far the planned runs of each log are logged and reviewed.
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
),
placed AS (
    SELECT r.*, (r.scenario, source_evidence.ontology_id, source_evidence.graph_refresh_id)
                IS NOT DISTINCT FROM (l.scenario, l.ontology_id, l.graph_refresh_id) AS is_own
    FROM logged_runs r JOIN run_logs l USING (log_id)
),
reviews AS (
    SELECT log_id, case_id, repeat_no,
           CASE WHEN bool_or(review_result = 'failed') THEN 'failed'
                WHEN bool_and(review_result IS NOT DISTINCT FROM 'passed') THEN 'passed'
                ELSE 'pending' END AS state
    FROM placed WHERE is_own GROUP BY 1, 2, 3
),
progress AS (
    SELECT log_id, suite_id, count(case_id) AS planned_runs,
           count(case_id) FILTER (state IS NULL) AS missing_runs,
           count(*) FILTER (state = 'pending') AS pending_runs,
           count(*) FILTER (state = 'passed') AS passed_runs,
           count(*) FILTER (state = 'failed') AS failed_runs
    FROM run_logs
    LEFT JOIN planned USING (log_id)
    LEFT JOIN reviews USING (log_id, case_id, repeat_no)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (suite_id),
       (SELECT count(*) FROM placed WHERE log_id = progress.log_id AND NOT is_own) AS foreign_runs,
       if(EXISTS (FROM placed WHERE log_id = progress.log_id AND is_own AND case_id = 'access'),
          [], ['access']) AS not_performed,
       CASE WHEN planned_runs = 0 THEN 'not_runnable'
            WHEN failed_runs > 0 THEN 'failed'
            WHEN missing_runs > 0 THEN 'incomplete'
            WHEN pending_runs > 0 THEN 'awaiting_review'
            ELSE 'passed' END AS status
FROM progress
