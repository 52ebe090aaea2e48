-- uses: clean_supplier_items
WITH sightings AS (
    SELECT *, (contract_name, catalog_item_number, uom_target) AS terms
    FROM clean_supplier_items WHERE material IS NOT NULL AND vendor_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY material, vendor_number, loaded_at ORDER BY row_seq) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY terms IS DISTINCT FROM
            lag(terms) OVER (PARTITION BY material, vendor_number ORDER BY loaded_at)
)
SELECT material, vendor_number, row_number() OVER pair::INTEGER AS version_no, contract_name,
       catalog_item_number, uom_target, loaded_at AS valid_from,
       lead(loaded_at) OVER pair AS valid_to
FROM changes WINDOW pair AS (PARTITION BY material, vendor_number ORDER BY loaded_at)
