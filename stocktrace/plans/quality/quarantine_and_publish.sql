-- How many rows of each table are published, and how many are held back for each reason.
WITH judged_suppliers AS (
    SELECT *, CASE
        WHEN coalesce(supplier_id, '') = ''
          OR count(*) OVER (PARTITION BY supplier_id) > 1 THEN 'bad_key'
        WHEN supplier_name IS NULL OR lead_time_days IS NULL THEN 'null_value'
        END AS fault
    FROM suppliers
),
judged_products AS (
    SELECT *, CASE
        WHEN coalesce(product_id, '') = ''
          OR count(*) OVER (PARTITION BY product_id) > 1 THEN 'bad_key'
        WHEN supplier_id IS NULL OR product_name IS NULL THEN 'null_value'
        WHEN supplier_id NOT IN (SELECT supplier_id FROM judged_suppliers WHERE fault IS NULL)
            THEN 'orphan'
        END AS fault
    FROM products
),
judged_sales_orders AS (
    SELECT *, CASE
        WHEN coalesce(order_id, '') = ''
          OR count(*) OVER (PARTITION BY order_id) > 1 THEN 'bad_key'
        WHEN status IS NULL OR due_at IS NULL THEN 'null_value'
        END AS fault
    FROM sales_orders
),
judged_inventory AS (
    SELECT *, CASE
        WHEN coalesce(inventory_id, '') = ''
          OR count(*) OVER (PARTITION BY inventory_id) > 1 THEN 'bad_key'
        WHEN product_id IS NULL OR warehouse_id IS NULL OR on_hand_qty IS NULL
          OR snapshot_at IS NULL THEN 'null_value'
        WHEN product_id NOT IN (SELECT product_id FROM judged_products WHERE fault IS NULL)
            THEN 'orphan'
        WHEN on_hand_qty < 0 THEN 'bad_quantity'
        END AS fault
    FROM inventory
),
judged_lines AS (
    SELECT *, CASE
        WHEN coalesce(order_line_id, '') = ''
          OR count(*) OVER (PARTITION BY order_line_id) > 1 THEN 'bad_key'
        WHEN order_id IS NULL OR product_id IS NULL OR requested_qty IS NULL
          OR allocated_qty IS NULL OR shortage_qty IS NULL THEN 'null_value'
        WHEN product_id NOT IN (SELECT product_id FROM judged_products WHERE fault IS NULL)
            THEN 'orphan'
        WHEN order_id NOT IN (SELECT order_id FROM judged_sales_orders WHERE fault IS NULL)
            THEN 'orphan'
        WHEN allocated_qty NOT BETWEEN 0 AND requested_qty
          OR shortage_qty <> requested_qty - allocated_qty THEN 'bad_quantity'
        END AS fault
    FROM order_lines
),
stock AS (
    SELECT product_id, on_hand_qty, coalesce(fault, CASE
        WHEN count(*) OVER (PARTITION BY product_id, fault) > 1 THEN 'duplicate_stock' END) AS fault
    FROM judged_inventory
),
lines AS (
    SELECT coalesce(l.fault, CASE
        WHEN o.status = 'Open' AND coalesce(s.on_hand_qty, 0)
            < sum(allocated_qty) OVER (PARTITION BY l.product_id, l.fault, o.status)
        THEN 'over_committed' END) AS fault
    FROM judged_lines l
    LEFT JOIN judged_sales_orders o ON o.order_id = l.order_id AND o.fault IS NULL
    LEFT JOIN stock s ON s.product_id = l.product_id AND s.fault IS NULL
),
outcomes AS (
    SELECT 'suppliers' AS table_name, fault FROM judged_suppliers
    UNION ALL
    SELECT 'products', fault FROM judged_products
    UNION ALL
    SELECT 'inventory', fault FROM stock
    UNION ALL
    SELECT 'sales_orders', fault FROM judged_sales_orders
    UNION ALL
    SELECT 'order_lines', fault FROM lines
)
SELECT table_name, coalesce(fault, 'published') AS outcome, count(*) AS row_count
FROM outcomes GROUP BY 1, 2
