-- The units that move from orders due after the reporting week to those short in it.
WITH open_orders AS (
    SELECT order_id, min(due_at) AS due_at FROM sales_orders WHERE status = 'Open' GROUP BY 1
),
takers AS (
    SELECT product_id, order_id, sum(requested_qty - allocated_qty) AS qty,
           sum(qty) OVER (PARTITION BY product_id ORDER BY due_at, order_id) AS upto
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE requested_qty > allocated_qty
      AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
    GROUP BY product_id, order_id, due_at
),
givers AS (
    SELECT product_id, order_id, sum(allocated_qty) AS qty,
           sum(qty) OVER (PARTITION BY product_id ORDER BY due_at DESC, order_id) AS upto
    FROM order_lines JOIN open_orders USING (order_id)
    WHERE allocated_qty > 0 AND due_at >= TIMESTAMPTZ '2026-09-21 00:00:00+00'
    GROUP BY product_id, order_id, due_at
)
SELECT t.product_id, g.order_id AS from_order_id, t.order_id AS to_order_id,
       (least(t.upto, g.upto) - greatest(t.upto - t.qty, g.upto - g.qty))::BIGINT AS moved_qty
FROM takers t
JOIN givers g
  ON g.product_id = t.product_id AND g.upto - g.qty < t.upto AND t.upto - t.qty < g.upto
