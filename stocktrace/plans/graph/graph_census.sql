-- The numbers of vertices per label and of edges per relationship.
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
),
vertices AS (
    SELECT label, id, count(*) AS copies FROM keyed WHERE id IS NOT NULL GROUP BY 1, 2
),
bound AS (
    SELECT 'supplies' AS relationship, 'Suppliers' AS src_label, supplier_id AS src_id,
           'Products' AS dst_label, product_id AS dst_id
    FROM products
    UNION ALL
    SELECT 'has_inventory', 'Products', product_id, 'InventoryItems', inventory_id FROM inventory
    UNION ALL
    SELECT 'contains_line', 'SalesOrders', order_id, 'OrderLines', order_line_id FROM order_lines
    UNION ALL
    SELECT 'refers_to', 'OrderLines', order_line_id, 'Products', product_id FROM order_lines
),
edges AS (
    SELECT relationship, [src_id, dst_id] AS pair, s.copies * d.copies AS joined
    FROM bound
    LEFT JOIN vertices s ON s.label = src_label AND s.id = src_id
    LEFT JOIN vertices d ON d.label = dst_label AND d.id = dst_id
    WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
)
SELECT 'vertex' AS kind, element, count(id) AS row_count, count(DISTINCT id) AS distinct_count,
       NULL::BIGINT AS dangling_count, NULL::BIGINT AS joined_count
FROM unnest(['Suppliers', 'Products', 'InventoryItems', 'SalesOrders', 'OrderLines']) t (element)
LEFT JOIN keyed ON label = element
GROUP BY element
UNION ALL
SELECT 'edge', element, count(pair), count(DISTINCT pair), count(pair) - count(joined),
       coalesce(sum(joined), 0)::BIGINT
FROM unnest(['supplies', 'has_inventory', 'contains_line', 'refers_to']) t (element)
LEFT JOIN edges ON relationship = element
GROUP BY element
