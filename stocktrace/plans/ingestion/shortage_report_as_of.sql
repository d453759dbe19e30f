-- The shortage report on the tables as the change records had left them at the week's end.
WITH payloads AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM source_records WHERE changed_at <= TIMESTAMPTZ '2026-09-17 12:00:00+00'
),
integers AS (
    SELECT *, list_transform(
        ['requested_qty', 'allocated_qty', 'shortage_qty', 'lead_time_days'],
        lambda name: CASE WHEN json_type(doc, name) IN ('BIGINT', 'UBIGINT')
                     THEN try_cast(doc ->> name AS BIGINT) END) AS numbers
    FROM payloads
),
order_changes AS (
    SELECT doc ->> 'order_id' AS order_id, doc ->> 'status' AS status,
           CASE WHEN regexp_full_match(doc ->> 'due_at',
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
           THEN try_cast(doc ->> 'due_at' AS TIMESTAMPTZ) END AS due_at
    FROM payloads
    WHERE target_table = 'sales_orders' AND order_id <> '' AND due_at IS NOT NULL
      AND json_type(doc, 'order_id') = 'VARCHAR' AND json_type(doc, 'status') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, record_id DESC) = 1
),
line_changes AS (
    SELECT doc ->> 'order_line_id' AS order_line_id, doc ->> 'order_id' AS order_id,
           doc ->> 'product_id' AS product_id, numbers[1] AS requested_qty,
           numbers[2] AS allocated_qty, numbers[3] AS shortage_qty
    FROM integers
    WHERE target_table = 'order_lines' AND order_line_id <> '' AND shortage_qty IS NOT NULL
      AND allocated_qty BETWEEN 0 AND requested_qty AND json_type(doc, 'order_line_id') = 'VARCHAR'
      AND json_type(doc, 'order_id') = 'VARCHAR' AND json_type(doc, 'product_id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY order_line_id ORDER BY changed_at DESC, record_id DESC) = 1
),
product_changes AS (
    SELECT doc ->> 'product_id' AS product_id, doc ->> 'supplier_id' AS supplier_id,
           doc ->> 'product_name' AS product_name
    FROM payloads
    WHERE target_table = 'products' AND product_id <> '' AND json_type(doc, 'product_id') = 'VARCHAR'
      AND json_type(doc, 'supplier_id') = 'VARCHAR' AND json_type(doc, 'product_name') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, record_id DESC) = 1
),
supplier_changes AS (
    SELECT doc ->> 'supplier_id' AS supplier_id, doc ->> 'supplier_name' AS supplier_name,
           numbers[4] AS lead_time_days
    FROM integers
    WHERE target_table = 'suppliers' AND supplier_id <> '' AND lead_time_days IS NOT NULL
      AND json_type(doc, 'supplier_id') = 'VARCHAR' AND json_type(doc, 'supplier_name') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY supplier_id ORDER BY changed_at DESC, record_id DESC) = 1
)
SELECT order_id, order_line_id, product_id, supplier_id,
       requested_qty - allocated_qty AS shortage_qty
FROM (FROM sales_orders ANTI JOIN order_changes USING (order_id) UNION ALL FROM order_changes)
JOIN (FROM order_lines ANTI JOIN line_changes USING (order_line_id) UNION ALL FROM line_changes)
    USING (order_id)
JOIN (FROM products ANTI JOIN product_changes USING (product_id) UNION ALL FROM product_changes)
    USING (product_id)
JOIN (FROM suppliers ANTI JOIN supplier_changes USING (supplier_id) UNION ALL FROM supplier_changes)
    USING (supplier_id)
WHERE status = 'Open' AND requested_qty > allocated_qty
  AND due_at >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
  AND due_at < TIMESTAMPTZ '2026-09-21 00:00:00+00'
