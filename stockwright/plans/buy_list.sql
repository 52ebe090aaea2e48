-- uses: buy_lines
SELECT row_seq, master_seq, req_number, req_item, material, plant, buyer_group, currency,
       vendor_number, contract_name, commodity_name, need_by_date, quantity, purchase_suggestion,
       price, line_value
FROM buy_lines
