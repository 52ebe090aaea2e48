-- uses: buy_lines
SELECT row_seq, master_seq, coalesce(COLUMNS('^c\d\d$'), '')
FROM (
    SELECT row_seq, master_seq, 'Requisition' AS c00, left(description, 100) AS c01, 'Yes' AS c02,
           strftime(need_by_date, '%Y%m%d') AS c03, justification AS c04, '' AS c05, '' AS c06,
           'PLANT1' AS c07, doc_type AS c08, 'No' AS c09, 'No' AS c10, '' AS c11,
           buyer_group AS c12, 'PO01' AS c13, '' AS c14, req_number AS c15, 'No' AS c16
    FROM buy_lines
)
