-- The products with more allocated to open orders than they have in stock.
WITH allocations AS (
    SELECT product_id, coalesce(sum(allocated_qty), 0) AS held
    FROM order_lines
    WHERE product_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM sales_orders WHERE status = 'Open')
    GROUP BY 1
),
stock AS (
    SELECT product_id, sum(on_hand_qty) AS stock_qty, count(*) AS stock_rows
    FROM inventory GROUP BY 1
)
SELECT product_id, held::BIGINT AS open_allocated_qty,
       coalesce(stock_qty, 0)::BIGINT AS on_hand_qty,
       coalesce(stock_rows, 0) AS inventory_rows,
       (held - coalesce(stock_qty, 0))::BIGINT AS excess_qty
FROM allocations LEFT JOIN stock USING (product_id)
WHERE held > coalesce(stock_qty, 0)
