-- The orders after the latest usable record of each has replaced its rows.
WITH payloads AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM source_records WHERE target_table = 'sales_orders'
),
usable AS (
    SELECT doc ->> 'order_id' AS order_id, doc ->> 'status' AS status,
           CASE WHEN regexp_full_match(doc ->> 'due_at',
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
           THEN try_cast(doc ->> 'due_at' AS TIMESTAMPTZ) END AS due_at,
           changed_at, record_id
    FROM payloads
    WHERE json_type(doc, 'order_id') = 'VARCHAR' AND json_type(doc, 'status') = 'VARCHAR'
      AND order_id <> '' AND due_at IS NOT NULL
),
winners AS (
    SELECT order_id, status, due_at FROM usable
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, record_id DESC) = 1
)
SELECT *, 'kept' AS action FROM sales_orders ANTI JOIN winners USING (order_id)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN sales_orders USING (order_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN sales_orders USING (order_id)
