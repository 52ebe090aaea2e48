-- uses: full_plan
SELECT DISTINCT row_seq, material, stock_qty FROM full_plan
