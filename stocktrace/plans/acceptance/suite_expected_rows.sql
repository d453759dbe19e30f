-- The expected report rows of every readable suite.
WITH suites AS (
    SELECT suite_id, doc, (doc ->> '$.window.startInclusive')::TIMESTAMPTZ AS window_start,
           (doc ->> '$.window.endExclusive')::TIMESTAMPTZ AS window_end
    FROM (SELECT *, try_cast(suite_json AS JSON) AS doc FROM acceptance_suites)
    WHERE doc IS NOT NULL
),
lists AS (
    SELECT suite_id, unnest(json_keys(doc, 'expectedRows')) AS scenario,
           unnest(json_extract(doc, '$.expectedRows.*')) AS items
    FROM suites
)
SELECT suite_id, scenario, row_no, item ->> 'orderId' AS order_id,
       item ->> 'orderLineId' AS order_line_id, item ->> 'productId' AS product_id,
       item ->> 'supplierId' AS supplier_id, (item ->> 'shortageQty')::BIGINT AS shortage_qty
FROM (
    SELECT suite_id, scenario, unnest(json_extract(items, '$[*]')) AS item,
           generate_subscripts(json_extract(items, '$[*]'), 1)::INT AS row_no
    FROM lists
)
