-- uses: full_plan
SELECT row_seq, master_seq, requirement_date, delivery_date, asked_date FROM full_plan
