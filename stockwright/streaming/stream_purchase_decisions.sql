-- uses: full_plan
SELECT row_seq, master_seq, material, should_purchase, purchase_suggestion, converted_qty,
       final_requirement_date, vendor_number, uom_review, no_supplier, justification
FROM full_plan WHERE kept
