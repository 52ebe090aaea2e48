-- uses: full_plan
SELECT row_seq, master_seq, uom_conversion_status, uom_review FROM full_plan WHERE kept
