-- uses: buy_list, clean_suppliers
SELECT row_seq, master_seq, material, vendor_number,
       if(vendor_number IS NULL, 'no_supplier', 'unapproved') AS reason, approved_vendor
FROM buy_list ANTI JOIN clean_suppliers USING (vendor_number)
LEFT JOIN (SELECT material, arg_min(vendor_number, row_seq) AS approved_vendor
           FROM clean_supplier_items SEMI JOIN clean_suppliers USING (vendor_number)
           GROUP BY material) USING (material)
