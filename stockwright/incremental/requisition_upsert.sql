-- uses: typed_requisitions
SELECT req_number, req_item, row_seq, material, requested_qty, delivery_date, plant, loaded_at,
       min(loaded_at) OVER item AS first_loaded_at
FROM typed_requisitions
WHERE material IS NOT NULL AND req_number IS NOT NULL AND req_item IS NOT NULL
WINDOW item AS (PARTITION BY req_number, req_item)
QUALIFY row_number() OVER (item ORDER BY loaded_at DESC, row_seq DESC) = 1
    AND coalesce(requested_qty > 0, true)
