-- The distinct paths from each asked supplier to the orders that depend on it.
WITH lines AS (SELECT DISTINCT * FROM order_lines),
asked AS (
    SELECT DISTINCT supplier_id FROM suppliers
    WHERE supplier_id IN (SELECT entity_id FROM lookup_requests WHERE entity_label = 'Suppliers')
)
SELECT DISTINCT a.supplier_id, p.product_id, refers_to.order_line_id, o.order_id
FROM asked a
JOIN products p ON p.supplier_id = a.supplier_id
JOIN lines refers_to ON refers_to.product_id = p.product_id
JOIN lines contains_line ON contains_line.order_line_id = refers_to.order_line_id
JOIN sales_orders o ON o.order_id = contains_line.order_id
