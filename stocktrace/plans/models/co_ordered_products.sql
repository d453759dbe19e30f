-- The companions of each product, by counting every pair in every basket.
WITH items AS (
    SELECT DISTINCT order_id, product_id
    FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
holding AS (
    SELECT product_id, count(*) AS baskets FROM items GROUP BY 1
),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
)
SELECT p.*, shared_orders / own.baskets AS confidence,
       shared_orders / own.baskets * (SELECT count(DISTINCT order_id) FROM items) / other.baskets
           AS lift
FROM pairs p
JOIN holding own ON own.product_id = p.product_id
JOIN holding other ON other.product_id = p.companion_id
WHERE shared_orders >= 3 AND shared_orders * 5 >= own.baskets
