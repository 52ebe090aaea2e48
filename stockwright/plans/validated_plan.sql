-- uses: full_plan
SELECT row_seq, master_seq, material, should_purchase, converted_qty, final_requirement_date,
       past_date, spot_lead_time, uom_review, no_supplier
FROM full_plan WHERE kept
