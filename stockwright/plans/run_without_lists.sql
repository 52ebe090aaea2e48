-- uses: full_plan
SELECT row_seq, master_seq, material, should_purchase, purchase_suggestion,
       if(asked_date < run_date + 19, run_date + 19, asked_date) AS final_requirement_date,
       '' AS vendor_number, '' AS vendor_name_platform, '' AS contract_name,
       '' AS catalog_item_number, '' AS uom_target, '' AS commodity_name,
       'ok' AS uom_conversion_status
FROM full_plan WHERE kept
