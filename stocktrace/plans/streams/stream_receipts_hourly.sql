-- The receipts per supplier and UTC hour, once all have arrived.
WITH counted AS (
    SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL AND received_at IS NOT NULL
),
line_products AS (
    SELECT order_line_id, min(product_id) AS product_id FROM order_lines GROUP BY 1
),
main_suppliers AS (
    SELECT product_id, min(supplier_id) AS supplier_id
    FROM products WHERE supplier_id IS NOT NULL GROUP BY 1
)
SELECT supplier_id, timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       count(*) AS receipt_count, sum(qty)::BIGINT AS received_qty,
       count(*) FILTER (recorded_at > received_at + INTERVAL 1 HOUR) AS late_count
FROM counted JOIN line_products USING (order_line_id) JOIN main_suppliers USING (product_id)
GROUP BY 1, 2
