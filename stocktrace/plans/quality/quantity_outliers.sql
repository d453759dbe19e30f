-- Requests more than ten median distances above their product's median.
WITH requests AS (
    SELECT * FROM order_lines WHERE product_id IS NOT NULL AND requested_qty > 0
),
medians AS (
    SELECT product_id, list_sort(list(requested_qty))[(count(*) + 1) // 2] AS median_qty
    FROM requests GROUP BY 1 HAVING count(*) >= 10
),
spreads AS (
    SELECT product_id,
           list_sort(list(abs(requested_qty - median_qty)))[(count(*) + 1) // 2] AS spread_qty
    FROM requests JOIN medians USING (product_id) GROUP BY 1
)
SELECT order_line_id, order_id, product_id, requested_qty, median_qty, spread_qty
FROM requests JOIN medians USING (product_id) JOIN spreads USING (product_id)
WHERE requested_qty - median_qty > 10::HUGEINT * greatest(spread_qty, 1)
