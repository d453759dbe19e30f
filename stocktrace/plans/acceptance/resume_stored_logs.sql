-- What each attempt to resume a log comes to, if the logs are stored as they are delivered.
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
responses AS (
    SELECT r.*, [run_context.scenario, run_context.workspace_id, run_context.data_agent_id,
                 run_context.ontology_id, run_context.graph_refresh_id] AS context,
           CASE WHEN l.log_id IS NULL THEN 'no_log'
                WHEN (context[1] = l.scenario) IS NOT TRUE THEN 'scenario'
                WHEN (context[2] = l.workspace_id) IS NOT TRUE THEN 'workspace_id'
                WHEN (context[3] = l.data_agent_id) IS NOT TRUE THEN 'data_agent_id'
                WHEN (context[4] = l.ontology_id) IS NOT TRUE THEN 'ontology_id'
                WHEN (context[5] = l.graph_refresh_id) IS NOT TRUE THEN 'graph_refresh_id'
                ELSE 'resumed' END AS outcome,
           [b.block_text FOR b IN blocks IF b.block_type = 'text' AND b.block_text IS NOT NULL]
               AS texts
    FROM agent_responses r LEFT JOIN run_logs l ON r.log_id = l.log_id
),
gained AS (
    SELECT log_id FROM planned
    ANTI JOIN logged_runs USING (log_id, case_id, repeat_no)
    SEMI JOIN (
        FROM responses
        WHERE outcome = 'resumed' AND is_error IS NOT TRUE AND (len(texts) > 1 OR texts[1] <> '')
    ) USING (log_id, case_id, repeat_no)
),
attempts AS (
    SELECT min(response_id) AS attempt_id, log_id, outcome FROM responses
    GROUP BY log_id, context, outcome
),
counted AS (
    SELECT *, (SELECT count(*) FROM gained WHERE log_id = a.log_id) AS gained_runs,
           (SELECT count(*) FROM logged_runs WHERE log_id = a.log_id) AS earlier_runs
    FROM attempts a
)
SELECT attempt_id, log_id, outcome, if(outcome = 'resumed', gained_runs, 0) AS appended_runs,
       if(outcome = 'no_log', 0, earlier_runs + gained_runs) AS stored_runs
FROM counted
