-- Each product's stock at the end of each day of the reporting week.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
stock AS (
    SELECT product_id, sum(on_hand_qty) AS stock_qty FROM inventory GROUP BY 1
),
demand AS (
    SELECT product_id, due_at, requested_qty AS qty
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE requested_qty > 0 AND product_id IS NOT NULL AND due_at IS NOT NULL
),
product_days AS (
    SELECT DISTINCT product_id, DATE '2026-09-14' + unnest(range(7))::INT AS day
    FROM demand
    WHERE due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
)
SELECT product_id, day AS stock_date,
       coalesce(sum(qty) FILTER (timezone('UTC', due_at)::DATE = day), 0)::BIGINT AS due_qty,
       (coalesce(min(stock_qty), 0)
        - coalesce(sum(qty) FILTER (timezone('UTC', due_at)::DATE <= day), 0))::BIGINT
           AS projected_qty
FROM product_days JOIN demand USING (product_id) LEFT JOIN stock USING (product_id)
GROUP BY 1, 2
