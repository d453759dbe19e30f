-- One stock row per product that equals its allocations.
SELECT 'I' || substr(product_id, 2) AS inventory_id, product_id, 'W01' AS warehouse_id,
       coalesce(sum(allocated_qty), 0)::BIGINT AS on_hand_qty,
       TIMESTAMPTZ '2026-09-14 00:00:00+00' AS snapshot_at
FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)
LEFT JOIN order_lines USING (product_id)
GROUP BY product_id
