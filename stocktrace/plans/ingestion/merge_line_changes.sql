-- The order lines after the latest usable record of each has replaced its rows.
WITH payloads AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM source_records WHERE target_table = 'order_lines'
),
usable AS (
    SELECT doc ->> 'order_line_id' AS order_line_id, doc ->> 'order_id' AS order_id,
           doc ->> 'product_id' AS product_id,
           CASE WHEN json_type(doc, 'requested_qty') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'requested_qty' AS BIGINT) END AS requested_qty,
           CASE WHEN json_type(doc, 'allocated_qty') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'allocated_qty' AS BIGINT) END AS allocated_qty,
           CASE WHEN json_type(doc, 'shortage_qty') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'shortage_qty' AS BIGINT) END AS shortage_qty,
           changed_at, record_id
    FROM payloads
    WHERE json_type(doc, 'order_line_id') = 'VARCHAR' AND json_type(doc, 'order_id') = 'VARCHAR'
      AND json_type(doc, 'product_id') = 'VARCHAR' AND order_line_id <> ''
      AND allocated_qty BETWEEN 0 AND requested_qty AND shortage_qty IS NOT NULL
),
winners AS (
    SELECT order_line_id, order_id, product_id, requested_qty, allocated_qty,
           requested_qty - allocated_qty AS shortage_qty
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY order_line_id ORDER BY changed_at DESC, record_id DESC) = 1
)
SELECT *, 'kept' AS action FROM order_lines ANTI JOIN winners USING (order_line_id)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN order_lines USING (order_line_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN order_lines USING (order_line_id)
