-- The logged runs, and those that the collected responses add.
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
answers AS (
    SELECT *, len(texts)::INT AS text_blocks,
           coalesce(array_to_string(texts, chr(10)), '') AS answer,
           is_error IS TRUE OR answer = '' AS failed
    FROM (
        SELECT DISTINCT *, coalesce([
            b.block_text FOR b IN blocks IF b.block_type = 'text' AND b.block_text IS NOT NULL
        ], []) AS texts
        FROM agent_responses
    )
),
strays AS (
    SELECT log_id, response_id FROM agent_responses JOIN run_logs l USING (log_id)
    WHERE run_context.scenario IS DISTINCT FROM l.scenario
       OR run_context.workspace_id IS DISTINCT FROM l.workspace_id
       OR run_context.data_agent_id IS DISTINCT FROM l.data_agent_id
       OR run_context.ontology_id IS DISTINCT FROM l.ontology_id
       OR run_context.graph_refresh_id IS DISTINCT FROM l.graph_refresh_id
)
SELECT log_id, case_id, repeat_no, scenario, question, review_result, actual, false AS appended
FROM logged_runs
UNION ALL
SELECT log_id, case_id, repeat_no, scenario, question, 'pending-review',
       arg_min(answer, response_id), true
FROM planned
ANTI JOIN logged_runs USING (log_id, case_id, repeat_no)
ANTI JOIN strays USING (log_id)
JOIN answers USING (log_id, case_id, repeat_no)
WHERE NOT failed
GROUP BY 1, 2, 3, 4, 5
