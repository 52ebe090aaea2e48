-- uses: full_plan
SELECT row_seq, master_seq, material, converted_qty FROM full_plan WHERE kept
