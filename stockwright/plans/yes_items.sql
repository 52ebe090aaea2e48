-- uses: full_plan
SELECT row_seq, master_seq, material, requested_qty, purchase_suggestion
FROM full_plan WHERE should_purchase = 'YES'
