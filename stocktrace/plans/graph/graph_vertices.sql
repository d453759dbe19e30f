-- One labelled vertex for each row that has a key.
SELECT 'Suppliers' AS entity_label, supplier_id AS vertex_id, *
FROM suppliers WHERE supplier_id IS NOT NULL
UNION ALL BY NAME
SELECT 'Products' AS entity_label, product_id AS vertex_id, *
FROM products WHERE product_id IS NOT NULL
UNION ALL BY NAME
SELECT 'InventoryItems' AS entity_label, inventory_id AS vertex_id, *
FROM inventory WHERE inventory_id IS NOT NULL
UNION ALL BY NAME
SELECT 'SalesOrders' AS entity_label, order_id AS vertex_id, *
FROM sales_orders WHERE order_id IS NOT NULL
UNION ALL BY NAME
SELECT 'OrderLines' AS entity_label, order_line_id AS vertex_id, *
FROM order_lines WHERE order_line_id IS NOT NULL
