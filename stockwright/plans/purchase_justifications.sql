-- uses: full_plan
SELECT row_seq, master_seq, justification FROM full_plan
