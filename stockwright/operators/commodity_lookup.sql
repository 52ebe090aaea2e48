SELECT material, cell_text(commodity_name) AS commodity_name FROM item_list
WHERE cell_text(material) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY material ORDER BY row_seq) = 1
