-- The PageRank of suppliers and products after ten iterations.
WITH RECURSIVE keyed AS (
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
    SELECT DISTINCT e.*
    FROM bound e
    JOIN vertices s ON s.label = src_label AND s.id = src_id
    JOIN vertices d ON d.label = dst_label AND d.id = dst_id
),
links AS (
    SELECT src_label AS label, src_id AS id, relationship, 'out' AS direction,
           dst_label AS neighbor_label, dst_id AS neighbor_id
    FROM edges
    UNION ALL
    SELECT dst_label, dst_id, relationship, 'in', src_label, src_id FROM edges
),
scores AS (
    SELECT label, id, 0 AS iteration, count(*) AS degree, 1::DOUBLE AS score
    FROM links GROUP BY 1, 2
    UNION ALL
    SELECT neighbor_label, neighbor_id, iteration + 1, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN links USING (label, id)
    WHERE iteration < 10
    GROUP BY 1, 2, 3
)
SELECT label AS entity_label, id AS vertex_id, coalesce(degree, 0) AS degree,
       coalesce(score, 0.15) AS score
FROM vertices LEFT JOIN (FROM scores WHERE iteration = 10) USING (label, id)
WHERE label IN ('Suppliers', 'Products')
