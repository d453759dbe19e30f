-- The shortages of a generated dataset with as many rows as the given tables.
WITH sizes AS (
    SELECT (SELECT count(*) FROM suppliers) AS vendors,
           (SELECT count(*) FROM products) AS items,
           (SELECT count(*) FROM sales_orders) AS orders
),
numbered AS (
    SELECT *, (n - 1) // 2 + 1 AS order_no, (n - 1) % items + 1 AS product_no
    FROM (SELECT *, unnest(range(1, 2 * orders + 1)) AS n FROM sizes)
)
SELECT 'O' || lpad(order_no::VARCHAR, greatest(length(orders::VARCHAR), 3)::INT, '0') AS order_id,
       'OL' || lpad(n::VARCHAR, greatest(length((2 * orders)::VARCHAR), 3)::INT, '0')
           AS order_line_id,
       'P' || lpad(product_no::VARCHAR, greatest(length(items::VARCHAR), 2)::INT, '0')
           AS product_id,
       'S' || lpad(((product_no - 1) % vendors + 1)::VARCHAR,
                   greatest(length(vendors::VARCHAR), 2)::INT, '0') AS supplier_id,
       (CASE n % 16 WHEN 1 THEN 4 WHEN 3 THEN 2 ELSE 3 END)::BIGINT AS shortage_qty
FROM numbered
WHERE n % 16 IN (1, 3, 5) AND (order_no - 1) % 15 < 7
