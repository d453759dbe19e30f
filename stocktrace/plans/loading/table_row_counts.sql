-- The number of rows in each business table.
SELECT 'suppliers' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows FROM suppliers
UNION ALL
SELECT 'products', count(*), count(*) > 0 FROM products
UNION ALL
SELECT 'inventory', count(*), count(*) > 0 FROM inventory
UNION ALL
SELECT 'sales_orders', count(*), count(*) > 0 FROM sales_orders
UNION ALL
SELECT 'order_lines', count(*), count(*) > 0 FROM order_lines
