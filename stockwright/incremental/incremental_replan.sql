-- uses: full_plan
SELECT new.row_seq, new.master_seq, new.material,
       if(old.row_seq IS NULL, 'new', 'changed') AS change_type,
       old.should_purchase AS old_should_purchase, new.should_purchase,
       old.purchase_suggestion AS old_purchase_suggestion, new.purchase_suggestion,
       old.asked_date AS old_final_requirement_date, new.asked_date AS final_requirement_date
FROM full_plan new
LEFT JOIN (SELECT * FROM weekly_plans WHERE run_date = DATE '2025-05-26') old
  ON new.row_seq = old.row_seq AND new.master_seq IS NOT DISTINCT FROM old.master_seq
WHERE (new.should_purchase, new.purchase_suggestion, new.asked_date)
      IS DISTINCT FROM (old.should_purchase, old.purchase_suggestion, old.asked_date)
