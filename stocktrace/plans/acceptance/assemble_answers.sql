-- The answer that each response's text blocks form.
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
)
SELECT response_id, text_blocks, answer, failed FROM answers
