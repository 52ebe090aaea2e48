-- uses: clean_supplier_items
SELECT material, * EXCLUDE (material, loaded_at) FROM clean_supplier_items
WHERE material IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY material ORDER BY row_seq) = 1
