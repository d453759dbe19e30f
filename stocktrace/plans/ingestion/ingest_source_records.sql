-- The outcome of reading each raw record against its table's columns.
WITH declared AS (
    SELECT * FROM (VALUES
        ('suppliers', 1, 'supplier_id', 'text'),
        ('suppliers', 2, 'supplier_name', 'text'),
        ('suppliers', 3, 'lead_time_days', 'number'),
        ('products', 1, 'product_id', 'text'),
        ('products', 2, 'supplier_id', 'text'),
        ('products', 3, 'product_name', 'text'),
        ('inventory', 1, 'inventory_id', 'text'),
        ('inventory', 2, 'product_id', 'text'),
        ('inventory', 3, 'warehouse_id', 'text'),
        ('inventory', 4, 'on_hand_qty', 'number'),
        ('inventory', 5, 'snapshot_at', 'time'),
        ('sales_orders', 1, 'order_id', 'text'),
        ('sales_orders', 2, 'status', 'text'),
        ('sales_orders', 3, 'due_at', 'time'),
        ('order_lines', 1, 'order_line_id', 'text'),
        ('order_lines', 2, 'order_id', 'text'),
        ('order_lines', 3, 'product_id', 'text'),
        ('order_lines', 4, 'requested_qty', 'number'),
        ('order_lines', 5, 'allocated_qty', 'number'),
        ('order_lines', 6, 'shortage_qty', 'number')
    ) AS c (target_table, place, field, kind)
),
payloads AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM source_records
),
fields AS (
    SELECT record_id, target_table, place, kind, json_type(doc) AS shape,
           json_type(doc, '$.' || field) AS found, doc ->> ('$.' || field) AS written,
           CASE WHEN found IN ('BIGINT', 'UBIGINT') THEN try_cast(written AS BIGINT) END AS number,
           CASE WHEN regexp_full_match(written,
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
           THEN try_cast(written AS TIMESTAMPTZ) END AS moment
    FROM payloads LEFT JOIN declared USING (target_table)
),
judged AS (
    SELECT record_id, target_table,
           CASE WHEN count(place) = 0 THEN 'unknown_table'
                WHEN min(shape) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN bool_or(written IS NULL OR (place = 1 AND written = '')) THEN 'missing_value'
                WHEN bool_or(if(kind = 'number', number IS NULL, found <> 'VARCHAR'))
                    THEN 'wrong_type'
                WHEN bool_or(kind = 'time' AND moment IS NULL) THEN 'bad_time'
                ELSE 'accepted' END AS outcome,
           min(written) FILTER (place = 1) AS row_key,
           arg_min(number, place) FILTER (kind = 'number') AS quantity,
           min(moment) FILTER (kind = 'time') AS instant
    FROM fields GROUP BY 1, 2
)
SELECT record_id, target_table, outcome,
       CASE WHEN outcome = 'accepted' THEN row_key END AS row_key,
       CASE WHEN outcome = 'accepted' THEN quantity END AS quantity,
       CASE WHEN outcome = 'accepted' THEN instant END AS instant
FROM judged
