-- uses: full_plan
SELECT row_seq, master_seq, open_qty, requested_qty, stock_qty, available_coverage FROM full_plan
