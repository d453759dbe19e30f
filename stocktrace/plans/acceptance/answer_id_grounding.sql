-- The ids that each run's answer cites, and whether they exist.
WITH ids AS (
    SELECT 'S' AS prefix, supplier_id AS id FROM suppliers
    UNION ALL
    SELECT 'P', product_id FROM products
    UNION ALL
    SELECT 'I', inventory_id FROM inventory
    UNION ALL
    SELECT 'O', order_id FROM sales_orders
    UNION ALL
    SELECT 'OL', order_line_id FROM order_lines
)
SELECT log_id, case_id, repeat_no, word AS cited_id,
       EXISTS (FROM ids WHERE id = word AND prefix = regexp_extract(word, '^[A-Z]+')) AS known,
       bool_or(list_contains(regexp_extract_all(question, '[A-Za-z0-9]+'), word)) AS in_question
FROM (SELECT *, unnest(regexp_extract_all(actual, '[A-Za-z0-9]+')) AS word FROM logged_runs)
WHERE regexp_full_match(word, '(S|P|I|O|OL)[0-9]+')
GROUP BY log_id, case_id, repeat_no, word
