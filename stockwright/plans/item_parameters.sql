-- uses: full_plan
SELECT row_seq, material, master_seq, material_type, mrp_type, lead_time, safety_stock,
       min_lot_size, rounding_value, max_stock, base_uom, material_group, material_group_desc
FROM full_plan
