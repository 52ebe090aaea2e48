-- uses: full_plan
SELECT row_seq, master_seq, mrp_type, stock_qty, safety_stock, reserved_qty, available_coverage,
       should_purchase
FROM full_plan
