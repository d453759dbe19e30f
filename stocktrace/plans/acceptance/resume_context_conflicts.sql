-- The context fields on which responses differ from their log.
WITH placed AS (
    SELECT * FROM (SELECT DISTINCT response_id, log_id, run_context FROM agent_responses)
    JOIN run_logs USING (log_id)
),
compared AS (
    SELECT log_id, response_id, 'scenario' AS field_name, scenario AS log_value,
           run_context.scenario AS response_value
    FROM placed
    UNION ALL
    SELECT log_id, response_id, 'workspace_id', workspace_id, run_context.workspace_id
    FROM placed
    UNION ALL
    SELECT log_id, response_id, 'data_agent_id', data_agent_id, run_context.data_agent_id
    FROM placed
    UNION ALL
    SELECT log_id, response_id, 'ontology_id', ontology_id, run_context.ontology_id
    FROM placed
    UNION ALL
    SELECT log_id, response_id, 'graph_refresh_id', graph_refresh_id, run_context.graph_refresh_id
    FROM placed
)
SELECT log_id, field_name, log_value, count(*) AS response_count,
       min(response_id) AS first_response_id,
       first(response_value ORDER BY response_id) AS response_value
FROM compared
WHERE response_value IS DISTINCT FROM log_value
GROUP BY 1, 2, 3
