-- The figures that each log's evidence document must show when it is read back.
SELECT log_id, l.scenario, count(case_id) AS run_count, count(DISTINCT case_id) AS case_count,
       count(*) FILTER (review_result = 'pending-review') AS pending_count,
       count(*) FILTER (source_evidence.independent_session) AS independent_count,
       coalesce(sum(length(actual)), 0)::BIGINT AS answer_chars
FROM run_logs l LEFT JOIN logged_runs USING (log_id)
GROUP BY 1, 2
