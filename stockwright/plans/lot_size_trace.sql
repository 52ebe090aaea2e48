-- uses: full_plan
SELECT row_seq, master_seq, theoretical_suggestion, min_lot_size, rounding_value,
       purchase_suggestion
FROM full_plan
