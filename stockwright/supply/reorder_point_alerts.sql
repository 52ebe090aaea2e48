-- uses: material_positions
SELECT * FROM (
    SELECT material, cell_number(reorder_point) AS reorder_point,
           stock_qty + open_qty AS supply_qty, greatest(max_stock - supply_qty, 0) AS refill_qty,
           n_requisitions
    FROM material_positions WHERE upper(mrp_type) = 'VB'
)
WHERE supply_qty < reorder_point
