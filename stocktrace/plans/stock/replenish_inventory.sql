-- The inventory after all receipts are applied.
WITH received AS (
    SELECT order_line_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT * FROM receipts WHERE qty IS NOT NULL) GROUP BY 1
),
by_product AS (
    SELECT product_id, sum(qty)::BIGINT AS qty, max(received_at) AS received_at
    FROM (SELECT DISTINCT order_line_id, product_id FROM order_lines)
    JOIN received USING (order_line_id)
    GROUP BY 1
)
SELECT inventory_id, product_id, warehouse_id, on_hand_qty + coalesce(qty, 0) AS on_hand_qty,
       greatest(snapshot_at, received_at) AS snapshot_at, coalesce(qty, 0) AS received_qty
FROM inventory LEFT JOIN by_product USING (product_id)
