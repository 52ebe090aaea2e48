-- uses: full_plan
SELECT row_seq, master_seq, asked_date, final_requirement_date FROM full_plan WHERE past_date
