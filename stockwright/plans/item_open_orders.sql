-- uses: full_plan
SELECT DISTINCT row_seq, material, open_qty, po_delivery_date FROM full_plan
