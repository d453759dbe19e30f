-- The clusters of orders that share short products, found by passing on the smallest order id.
WITH RECURSIVE due_orders AS (
    SELECT order_id FROM sales_orders
    WHERE status = 'Open'
      AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
),
links AS (
    SELECT DISTINCT order_id, product_id
    FROM order_lines SEMI JOIN due_orders USING (order_id)
    WHERE product_id IS NOT NULL AND requested_qty > allocated_qty
),
labels (order_id, cluster_id) USING KEY (order_id) AS (
    SELECT DISTINCT order_id, order_id FROM links
    UNION ALL
    SELECT b.order_id, min(offer.cluster_id)
    FROM (
        SELECT product_id, min(cluster_id) AS cluster_id
        FROM labels JOIN links USING (order_id) GROUP BY 1
    ) offer
    JOIN links b USING (product_id)
    JOIN recurring.labels known ON known.order_id = b.order_id
    WHERE offer.cluster_id < known.cluster_id
    GROUP BY 1
),
sizes AS (
    SELECT cluster_id, count(DISTINCT order_id) AS cluster_orders,
           count(DISTINCT product_id) AS cluster_products
    FROM labels JOIN links USING (order_id) GROUP BY 1
)
SELECT order_id, cluster_id, cluster_orders, cluster_products
FROM labels JOIN sizes USING (cluster_id)
