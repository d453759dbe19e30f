-- How many rows have each request's label and id.
WITH keyed AS (
    SELECT 'Suppliers' AS label, supplier_id AS id FROM suppliers
    UNION ALL
    SELECT 'Products', product_id FROM products
    UNION ALL
    SELECT 'InventoryItems', inventory_id FROM inventory
    UNION ALL
    SELECT 'SalesOrders', order_id FROM sales_orders
    UNION ALL
    SELECT 'OrderLines', order_line_id FROM order_lines
)
SELECT request_id, entity_label, entity_id, count(id) > 0 AS found, count(id) AS row_count
FROM lookup_requests LEFT JOIN keyed ON label = entity_label AND id = entity_id
GROUP BY 1, 2, 3
