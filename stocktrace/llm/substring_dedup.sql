-- The words of each document that lie in 50 consecutive words of a document with a smaller id.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS position
    FROM docs
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words
),
judged AS (
    SELECT row_no, position, word,
           position + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
),
remaining AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM (
        FROM judged
        QUALIFY bool_or(repeats) OVER (PARTITION BY row_no ORDER BY position ROWS 49 PRECEDING)
            IS NOT TRUE
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN remaining USING (row_no)
