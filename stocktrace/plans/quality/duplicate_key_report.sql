-- The repeated keys of each table, and the columns in which their rows disagree.
SELECT 'suppliers' AS table_name, supplier_id AS row_key, count(*) AS copies,
       count(DISTINCT t) AS variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT [supplier_name]) > 1 THEN 'supplier_name' END,
           CASE WHEN count(DISTINCT [lead_time_days]) > 1 THEN 'lead_time_days' END
       ) AS differing_columns
FROM suppliers t WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key, count(*) AS copies,
       count(DISTINCT t) AS variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT [supplier_id]) > 1 THEN 'supplier_id' END,
           CASE WHEN count(DISTINCT [product_name]) > 1 THEN 'product_name' END
       ) AS differing_columns
FROM products t WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'inventory' AS table_name, inventory_id AS row_key, count(*) AS copies,
       count(DISTINCT t) AS variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
           CASE WHEN count(DISTINCT [warehouse_id]) > 1 THEN 'warehouse_id' END,
           CASE WHEN count(DISTINCT [on_hand_qty]) > 1 THEN 'on_hand_qty' END,
           CASE WHEN count(DISTINCT [snapshot_at]) > 1 THEN 'snapshot_at' END
       ) AS differing_columns
FROM inventory t WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_orders' AS table_name, order_id AS row_key, count(*) AS copies,
       count(DISTINCT t) AS variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END,
           CASE WHEN count(DISTINCT [due_at]) > 1 THEN 'due_at' END
       ) AS differing_columns
FROM sales_orders t WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, order_line_id AS row_key, count(*) AS copies,
       count(DISTINCT t) AS variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT [order_id]) > 1 THEN 'order_id' END,
           CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
           CASE WHEN count(DISTINCT [requested_qty]) > 1 THEN 'requested_qty' END,
           CASE WHEN count(DISTINCT [allocated_qty]) > 1 THEN 'allocated_qty' END,
           CASE WHEN count(DISTINCT [shortage_qty]) > 1 THEN 'shortage_qty' END
       ) AS differing_columns
FROM order_lines t WHERE order_line_id IS NOT NULL GROUP BY order_line_id HAVING count(*) > 1
