-- The successive states of each order, with when each was valid.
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
states AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY record_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at)
    QUALIFY status IS DISTINCT FROM lag(status) OVER history
         OR due_at IS DISTINCT FROM lag(due_at) OVER history
)
SELECT order_id, (row_number() OVER history)::INT AS version_no, status, due_at,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY order_id ORDER BY changed_at)
