-- The stock rows of each asked product.
WITH asked AS (
    SELECT request_id, entity_id AS product_id,
           EXISTS (FROM products p WHERE p.product_id = entity_id) AS found
    FROM lookup_requests WHERE entity_label = 'Products'
)
SELECT a.*, inventory_id, warehouse_id, on_hand_qty, snapshot_at
FROM asked a
LEFT JOIN (SELECT DISTINCT * FROM inventory WHERE inventory_id IS NOT NULL) i
  ON found AND i.product_id = a.product_id
