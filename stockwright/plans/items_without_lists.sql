-- uses: clean_requisitions
SELECT row_seq, material, '' AS vendor_number, '' AS vendor_name_platform, '' AS contract_name,
       '' AS catalog_item_number, '' AS uom_target, '' AS commodity_name
FROM clean_requisitions
