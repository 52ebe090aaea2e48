-- uses: buy_list
SELECT row_seq, master_seq, material, vendor_number, currency, line_value, offered_contract,
       offered_vendor, n_contracts
FROM buy_list
JOIN (SELECT material,
             first(contract_name ORDER BY loaded_at DESC, row_seq) AS offered_contract,
             first(vendor_number ORDER BY loaded_at DESC, row_seq) AS offered_vendor,
             count(DISTINCT contract_name) AS n_contracts
      FROM clean_supplier_items WHERE contract_name IS NOT NULL GROUP BY material) USING (material)
WHERE contract_name IS NULL
