-- The cases of every readable suite.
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
)
SELECT suite_id, case_no, case_id, question, item ->> 'expected' AS expected,
       CASE WHEN json_type(item, 'initial') = 'BOOLEAN'
           THEN (item ->> 'initial')::BOOLEAN END AS initial_flag,
       CASE WHEN json_type(item, 'initial') = 'ARRAY'
           THEN item ->> '$.initial[*]' END AS initial_ids,
       CASE WHEN json_type(item, 'replenished') = 'BOOLEAN'
           THEN (item ->> 'replenished')::BOOLEAN END AS replenished_flag,
       CASE WHEN json_type(item, 'replenished') = 'ARRAY'
           THEN item ->> '$.replenished[*]' END AS replenished_ids,
       window_start, window_end
FROM cases
