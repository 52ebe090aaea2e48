-- uses: full_plan
SELECT row_seq, master_seq, material, requested_qty, stock_qty, reserved_qty, open_qty,
       reservation_number, cost_center, requirement_date, po_delivery_date,
       asked_date AS final_requirement_date, available_coverage, demand, should_purchase,
       theoretical_suggestion, purchase_suggestion
FROM full_plan
