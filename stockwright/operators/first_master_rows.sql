-- uses: clean_material_master
SELECT * FROM clean_material_master
WHERE material IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY material ORDER BY row_seq) = 1
