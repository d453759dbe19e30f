-- The figures that an unchanged copy of each table has.
SELECT 'suppliers' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows,
       count(DISTINCT supplier_id) AS key_count,
       3 * count(*) - count(supplier_id) - count(supplier_name) -
           count(lead_time_days) AS null_cells,
       0::BIGINT AS differing_rows
FROM suppliers
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows,
       count(DISTINCT product_id) AS key_count,
       3 * count(*) - count(product_id) - count(supplier_id) - count(product_name) AS null_cells,
       0::BIGINT AS differing_rows
FROM products
UNION ALL
SELECT 'inventory' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows,
       count(DISTINCT inventory_id) AS key_count,
       5 * count(*) - count(inventory_id) - count(product_id) - count(warehouse_id) -
           count(on_hand_qty) - count(snapshot_at) AS null_cells,
       0::BIGINT AS differing_rows
FROM inventory
UNION ALL
SELECT 'sales_orders' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows,
       count(DISTINCT order_id) AS key_count,
       3 * count(*) - count(order_id) - count(status) - count(due_at) AS null_cells,
       0::BIGINT AS differing_rows
FROM sales_orders
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows,
       count(DISTINCT order_line_id) AS key_count,
       6 * count(*) - count(order_line_id) - count(order_id) - count(product_id) -
           count(requested_qty) - count(allocated_qty) -
           count(shortage_qty) AS null_cells,
       0::BIGINT AS differing_rows
FROM order_lines
