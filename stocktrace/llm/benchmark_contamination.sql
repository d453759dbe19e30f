-- The words of each document inside ten consecutive words of an item, or all of a shorter item.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND size > 0),
windows AS (
    SELECT row_no, is_item, id, size, position, string_agg(word, ' ') OVER (
        PARTITION BY row_no, size ORDER BY position
        ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS passage
    FROM (
        SELECT row_no, is_item, id, size, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS position
        FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)
    )
    QUALIFY position + size - 1 <= n_words
),
hits AS (
    SELECT doc.row_no,
           list_unique(flatten(list(range(doc.position, doc.position + doc.size)))) AS n_hit,
           list_sort(list_distinct(list(item.id::VARCHAR))) AS items
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
