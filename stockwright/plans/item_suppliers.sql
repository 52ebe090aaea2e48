-- uses: full_plan
SELECT DISTINCT row_seq, material, vendor_number, vendor_name_platform, contract_name,
       catalog_item_number, uom_target
FROM full_plan
