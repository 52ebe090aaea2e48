SELECT commodity_name, cell_text(parent_commodity) AS parent, cell_text(buyer_group) AS owner
FROM commodity_groups WHERE cell_text(commodity_name) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY commodity_name ORDER BY row_seq) = 1
