-- uses: full_plan
SELECT row_seq, master_seq, material, vendor_number, vendor_name_platform, contract_name,
       catalog_item_number, commodity_name, uom_erp, uom_target, converted_qty, converted_price,
       uom_conversion_status
FROM full_plan
