-- One directed edge for each row and relationship that has both ends.
WITH bound AS (
    SELECT 'supplies' AS relationship, 'Suppliers' AS src_label, supplier_id AS src_id,
           'Products' AS dst_label, product_id AS dst_id
    FROM products
    UNION ALL
    SELECT 'has_inventory', 'Products', product_id, 'InventoryItems', inventory_id FROM inventory
    UNION ALL
    SELECT 'contains_line', 'SalesOrders', order_id, 'OrderLines', order_line_id FROM order_lines
    UNION ALL
    SELECT 'refers_to', 'OrderLines', order_line_id, 'Products', product_id FROM order_lines
)
SELECT * FROM bound WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
