-- uses: full_plan
SELECT row_seq, master_seq, uom_erp, uom_target, uom_conversion_status FROM full_plan
