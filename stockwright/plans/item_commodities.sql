-- uses: full_plan
SELECT DISTINCT row_seq, material, commodity_name FROM full_plan
