-- Each suite's expected rows against the real report for its window.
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
),
expected AS (
    SELECT suite_id, scenario, row_no, item ->> 'orderId' AS order_id,
           item ->> 'orderLineId' AS order_line_id, item ->> 'productId' AS product_id,
           item ->> 'supplierId' AS supplier_id, (item ->> 'shortageQty')::BIGINT AS shortage_qty
    FROM (
        SELECT suite_id, scenario, unnest(json_extract(items, '$[*]')) AS item,
               generate_subscripts(json_extract(items, '$[*]'), 1)::INT AS row_no
        FROM lists
    )
),
received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
replenished AS (
    SELECT l.* REPLACE (allocated_qty + coalesce(qty, 0) AS allocated_qty)
    FROM order_lines l LEFT JOIN received USING (order_line_id)
),
lines AS (
    SELECT 'initial' AS scenario, * FROM order_lines
    UNION ALL
    SELECT 'replenished', * FROM replenished
),
actual AS (
    SELECT suite_id, scenario, order_id, order_line_id, product_id, supplier_id,
           requested_qty - allocated_qty AS shortage_qty
    FROM sales_orders
    JOIN lines USING (order_id)
    JOIN products USING (product_id)
    JOIN suppliers USING (supplier_id)
    JOIN suites ON due_at >= window_start AND due_at < window_end
    WHERE status = 'Open' AND requested_qty > allocated_qty
),
copies AS (
    SELECT * EXCLUDE (row_no), count(row_no) AS wanted, count(*) - count(row_no) AS got
    FROM (FROM expected UNION ALL BY NAME FROM actual)
    GROUP BY ALL
)
SELECT suite_id, scenario, coalesce(sum(wanted), 0)::BIGINT AS expected_rows,
       coalesce(sum(got), 0)::BIGINT AS actual_rows,
       sum(greatest(wanted - got, 0))::BIGINT AS missing_rows,
       sum(greatest(got - wanted, 0))::BIGINT AS unexpected_rows,
       missing_rows = 0 AND unexpected_rows = 0 AS passed
FROM (
    SELECT suite_id, unnest(['initial', 'replenished']) AS scenario
    FROM suites WHERE window_start IS NOT NULL AND window_end IS NOT NULL
)
LEFT JOIN copies USING (suite_id, scenario)
GROUP BY 1, 2
