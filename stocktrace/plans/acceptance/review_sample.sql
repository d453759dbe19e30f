-- The five pending runs with the smallest lots for each agent and scenario.
WITH pending AS (
    SELECT DISTINCT log_id, case_id, repeat_no
    FROM logged_runs WHERE review_result = 'pending-review'
)
SELECT data_agent_id, scenario,
       (row_number() OVER (PARTITION BY data_agent_id, scenario
            ORDER BY sha256(concat_ws('|', log_id, case_id, repeat_no))))::INT AS sample_no,
       log_id, case_id, repeat_no,
       count(*) OVER (PARTITION BY data_agent_id, scenario) AS stratum_runs
FROM pending JOIN run_logs USING (log_id)
QUALIFY sample_no <= 5
