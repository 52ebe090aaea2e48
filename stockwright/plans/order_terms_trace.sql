-- uses: full_plan
SELECT row_seq, master_seq, requested_qty, valuation_price, converted_qty, converted_price
FROM full_plan
