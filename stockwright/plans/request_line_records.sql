-- uses: buy_lines
SELECT row_seq, master_seq, coalesce(COLUMNS('^c\d\d$'), '')
FROM (
    SELECT row_seq, master_seq, 'Request Line' AS c00, '1' AS c01, catalog_item_number AS c02,
           '' AS c03, description AS c04,
           regexp_replace(quantity::VARCHAR::DECIMAL(38, 6)::VARCHAR, '0{1,5}$', '') AS c05,
           regexp_replace(price::VARCHAR::DECIMAL(38, 6)::VARCHAR, '0{1,5}$', '') AS c06,
           strftime(need_by_date, '%Y%m%d') AS c07, '' AS c08, vendor_name_platform AS c09,
           vendor_number AS c10, uom_target AS c11, commodity_name AS c12, contract_name AS c13,
           currency AS c14, '' AS c15, plant AS c16, storage_location AS c17,
           reservation_number AS c18, '' AS c19, '' AS c20, '' AS c21, 'Goods' AS c22, plant AS c23,
           '' AS c24, account_category AS c25, '' AS c26, '' AS c27, buyer_group AS c28, '1' AS c29,
           '' AS c30, req_number AS c31, vendor_number AS c32, contract_name AS c33
    FROM buy_lines
)
