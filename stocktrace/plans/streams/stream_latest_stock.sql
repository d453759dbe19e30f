-- The newest snapshot of each inventory item, once all records have arrived.
WITH payloads AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM source_records WHERE target_table = 'inventory'
),
usable AS (
    SELECT doc ->> 'inventory_id' AS inventory_id, doc ->> 'product_id' AS product_id,
           doc ->> 'warehouse_id' AS warehouse_id,
           CASE WHEN json_type(doc, 'on_hand_qty') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'on_hand_qty' AS BIGINT) END AS on_hand_qty,
           CASE WHEN regexp_full_match(doc ->> 'snapshot_at',
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
           THEN try_cast(doc ->> 'snapshot_at' AS TIMESTAMPTZ) END AS snapshot_at,
           record_id
    FROM payloads
    WHERE json_type(doc, 'inventory_id') = 'VARCHAR' AND json_type(doc, 'product_id') = 'VARCHAR'
      AND json_type(doc, 'warehouse_id') = 'VARCHAR'
      AND inventory_id <> '' AND on_hand_qty >= 0 AND snapshot_at IS NOT NULL
),
winners AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY snapshot_at DESC, record_id DESC) = 1
),
applied AS (
    SELECT * FROM winners w
    ANTI JOIN inventory i ON i.inventory_id = w.inventory_id AND i.snapshot_at > w.snapshot_at
)
SELECT *, NULL::BIGINT AS record_id FROM inventory ANTI JOIN applied USING (inventory_id)
UNION ALL
SELECT * FROM applied
