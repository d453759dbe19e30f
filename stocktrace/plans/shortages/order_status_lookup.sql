-- The status and due time of each asked order.
SELECT request_id, entity_id AS order_id, o.order_id IS NOT NULL AS found, status, due_at
FROM lookup_requests LEFT JOIN (SELECT DISTINCT * FROM sales_orders) o ON o.order_id = entity_id
WHERE entity_label = 'SalesOrders'
