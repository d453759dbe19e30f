-- The order lines that break a rule, with all the rules that they break.
WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN coalesce(order_line_id, '') = '' THEN 'blank_key' END,
        CASE WHEN order_line_id IS NULL OR order_id IS NULL OR product_id IS NULL
               OR requested_qty IS NULL OR allocated_qty IS NULL OR shortage_qty IS NULL
            THEN 'null_value' END,
        CASE WHEN NOT EXISTS (FROM sales_orders o WHERE o.order_id = l.order_id)
            THEN 'unknown_order' END,
        CASE WHEN NOT EXISTS (FROM products p WHERE p.product_id = l.product_id)
            THEN 'unknown_product' END,
        CASE WHEN least(requested_qty, allocated_qty, shortage_qty) < 0
            THEN 'negative_quantity' END,
        CASE WHEN allocated_qty > requested_qty THEN 'over_allocated' END,
        CASE WHEN shortage_qty <> requested_qty - allocated_qty THEN 'wrong_shortage' END
    ) AS broken_rules
    FROM order_lines l
)
SELECT * FROM checked WHERE broken_rules <> ''
