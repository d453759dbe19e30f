-- Every distinct violation of the rules of a valid dataset.
WITH keyed AS (
    SELECT 'suppliers' AS table_name, 'supplier_id' AS column_name, supplier_id AS row_key
    FROM suppliers
    UNION ALL
    SELECT 'products', 'product_id', product_id FROM products
    UNION ALL
    SELECT 'inventory', 'inventory_id', inventory_id FROM inventory
    UNION ALL
    SELECT 'sales_orders', 'order_id', order_id FROM sales_orders
    UNION ALL
    SELECT 'order_lines', 'order_line_id', order_line_id FROM order_lines
),
allocations AS (
    SELECT product_id, coalesce(sum(allocated_qty), 0) AS held
    FROM order_lines
    WHERE product_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM sales_orders WHERE status = 'Open')
    GROUP BY 1
),
stock AS (
    SELECT product_id, sum(on_hand_qty) AS stock_qty FROM inventory GROUP BY 1
)
SELECT 'blank_key' AS rule_name, table_name, column_name, row_key
FROM keyed WHERE coalesce(row_key, '') = ''
UNION
SELECT 'duplicate_key', table_name, column_name, row_key
FROM keyed WHERE row_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION
SELECT 'null_value', 'suppliers', 'supplier_id', supplier_id
FROM suppliers WHERE supplier_id IS NULL
UNION
SELECT 'null_value', 'suppliers', 'supplier_name', supplier_id
FROM suppliers WHERE supplier_name IS NULL
UNION
SELECT 'null_value', 'suppliers', 'lead_time_days', supplier_id
FROM suppliers WHERE lead_time_days IS NULL
UNION
SELECT 'null_value', 'products', 'product_id', product_id
FROM products WHERE product_id IS NULL
UNION
SELECT 'null_value', 'products', 'supplier_id', product_id
FROM products WHERE supplier_id IS NULL
UNION
SELECT 'null_value', 'products', 'product_name', product_id
FROM products WHERE product_name IS NULL
UNION
SELECT 'null_value', 'inventory', 'inventory_id', inventory_id
FROM inventory WHERE inventory_id IS NULL
UNION
SELECT 'null_value', 'inventory', 'product_id', inventory_id
FROM inventory WHERE product_id IS NULL
UNION
SELECT 'null_value', 'inventory', 'warehouse_id', inventory_id
FROM inventory WHERE warehouse_id IS NULL
UNION
SELECT 'null_value', 'inventory', 'on_hand_qty', inventory_id
FROM inventory WHERE on_hand_qty IS NULL
UNION
SELECT 'null_value', 'inventory', 'snapshot_at', inventory_id
FROM inventory WHERE snapshot_at IS NULL
UNION
SELECT 'null_value', 'sales_orders', 'order_id', order_id
FROM sales_orders WHERE order_id IS NULL
UNION
SELECT 'null_value', 'sales_orders', 'status', order_id
FROM sales_orders WHERE status IS NULL
UNION
SELECT 'null_value', 'sales_orders', 'due_at', order_id
FROM sales_orders WHERE due_at IS NULL
UNION
SELECT 'null_value', 'order_lines', 'order_line_id', order_line_id
FROM order_lines WHERE order_line_id IS NULL
UNION
SELECT 'null_value', 'order_lines', 'order_id', order_line_id
FROM order_lines WHERE order_id IS NULL
UNION
SELECT 'null_value', 'order_lines', 'product_id', order_line_id
FROM order_lines WHERE product_id IS NULL
UNION
SELECT 'null_value', 'order_lines', 'requested_qty', order_line_id
FROM order_lines WHERE requested_qty IS NULL
UNION
SELECT 'null_value', 'order_lines', 'allocated_qty', order_line_id
FROM order_lines WHERE allocated_qty IS NULL
UNION
SELECT 'null_value', 'order_lines', 'shortage_qty', order_line_id
FROM order_lines WHERE shortage_qty IS NULL
UNION
SELECT 'orphan_reference', 'products', 'supplier_id', product_id
FROM products ANTI JOIN suppliers USING (supplier_id)
UNION
SELECT 'orphan_reference', 'inventory', 'product_id', inventory_id
FROM inventory ANTI JOIN products USING (product_id)
UNION
SELECT 'orphan_reference', 'order_lines', 'product_id', order_line_id
FROM order_lines ANTI JOIN products USING (product_id)
UNION
SELECT 'orphan_reference', 'order_lines', 'order_id', order_line_id
FROM order_lines ANTI JOIN sales_orders USING (order_id)
UNION
SELECT 'negative_quantity', 'inventory', 'on_hand_qty', inventory_id
FROM inventory WHERE on_hand_qty < 0
UNION
SELECT 'negative_quantity', 'order_lines', 'requested_qty', order_line_id
FROM order_lines WHERE requested_qty < 0
UNION
SELECT 'negative_quantity', 'order_lines', 'allocated_qty', order_line_id
FROM order_lines WHERE allocated_qty < 0
UNION
SELECT 'negative_quantity', 'order_lines', 'shortage_qty', order_line_id
FROM order_lines WHERE shortage_qty < 0
UNION
SELECT 'duplicate_stock', 'inventory', 'product_id', inventory_id
FROM inventory WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) > 1
UNION
SELECT 'over_allocated', 'order_lines', 'allocated_qty', order_line_id
FROM order_lines WHERE allocated_qty > requested_qty
UNION
SELECT 'wrong_shortage', 'order_lines', 'shortage_qty', order_line_id
FROM order_lines WHERE shortage_qty <> requested_qty - allocated_qty
UNION
SELECT 'over_committed', 'inventory', 'on_hand_qty', product_id
FROM allocations LEFT JOIN stock USING (product_id) WHERE held > coalesce(stock_qty, 0)
