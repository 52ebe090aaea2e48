-- uses: full_plan
SELECT row_seq, master_seq, material_type, mrp_type, safety_stock, max_stock, reserved_qty, demand
FROM full_plan
