-- The components of documents, with distinct ids, whose five-word shingles are 85% alike.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS position
        FROM texts
    )
    QUALIFY position <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT ours.doc_id, theirs.doc_id AS other_id
    FROM (FROM shingles JOIN sizes USING (doc_id)) ours
    JOIN (FROM shingles JOIN sizes USING (doc_id)) theirs USING (shingle)
    GROUP BY 1, 2, ours.n_shingles, theirs.n_shingles
    HAVING 100 * count(*) >= 85 * (ours.n_shingles + theirs.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM texts
    UNION
    SELECT links.doc_id, reached_id FROM links JOIN reached ON other_id = reached.doc_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
