-- uses: full_plan
SELECT row_seq, master_seq, req_number, material, should_purchase, purchase_suggestion,
       converted_qty, final_requirement_date, vendor_number, justification,
       if(should_purchase = 'YES', 1 + 2 * row_number() OVER file_order, NULL) AS record_no
FROM full_plan WHERE kept
WINDOW file_order AS (PARTITION BY should_purchase ORDER BY row_seq, master_seq)
