-- Whether the repeats of each case got the same answer.
WITH answers AS (
    SELECT DISTINCT log_id, case_id, repeat_no,
           trim(regexp_replace(
               translate(actual, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \t\r\n]+', ' ', 'g'), ' ') AS answer
    FROM logged_runs
)
SELECT log_id, case_id, count(DISTINCT repeat_no) AS repeat_count,
       count(DISTINCT answer) AS answer_count,
       first(answer ORDER BY votes DESC, answer) AS common_answer, max(votes) AS common_count,
       answer_count = 1 AS consistent
FROM (SELECT *, count(*) OVER (PARTITION BY log_id, case_id, answer) AS votes FROM answers)
GROUP BY 1, 2
