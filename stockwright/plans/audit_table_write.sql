-- uses: full_plan
SELECT run_date, row_seq, master_seq, plant, material, description, stock_qty, reserved_qty,
       open_qty, requested_qty, available_coverage, demand, should_purchase, theoretical_suggestion,
       purchase_suggestion, converted_qty, uom_erp, uom_target, uom_conversion_status,
       reservation_number, requirement_date, delivery_date, final_requirement_date, justification,
       req_number, vendor_name_platform, vendor_number, contract_name, commodity_name, buyer_group,
       currency
FROM full_plan WHERE kept
