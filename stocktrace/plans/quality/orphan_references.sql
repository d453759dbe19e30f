-- The ids that rows refer to and no parent row has.
SELECT 'products' AS table_name, 'supplier_id' AS column_name, supplier_id AS missing_id,
       count(*) AS row_count
FROM products ANTI JOIN suppliers USING (supplier_id)
WHERE supplier_id IS NOT NULL GROUP BY supplier_id
UNION ALL
SELECT 'inventory' AS table_name, 'product_id' AS column_name, product_id AS missing_id,
       count(*) AS row_count
FROM inventory ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, product_id AS missing_id,
       count(*) AS row_count
FROM order_lines ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, order_id AS missing_id,
       count(*) AS row_count
FROM order_lines ANTI JOIN sales_orders USING (order_id)
WHERE order_id IS NOT NULL GROUP BY order_id
