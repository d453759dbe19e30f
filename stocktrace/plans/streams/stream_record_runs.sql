-- The attempts and first good answer of each unlogged run, once all responses have arrived.
WITH answers AS (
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
SELECT log_id, case_id, repeat_no, count(*) AS attempts, count(*) FILTER (failed) AS failures,
       min(response_id) FILTER (NOT failed) AS response_id,
       arg_min(answer, response_id) FILTER (NOT failed) AS actual
FROM answers
SEMI JOIN run_logs USING (log_id)
ANTI JOIN strays USING (response_id)
ANTI JOIN logged_runs USING (log_id, case_id, repeat_no)
GROUP BY 1, 2, 3
