-- uses: full_plan
SELECT row_seq, master_seq, should_purchase, demand, available_coverage, theoretical_suggestion
FROM full_plan
