-- uses: weekly_plans
SELECT req_number, req_item, run_date AS sent_on, row_seq, master_seq, material,
       requested_qty AS quantity, final_requirement_date AS need_by_date
FROM weekly_plans
WHERE NOT whole AND kept AND should_purchase = 'YES'
  AND req_number IS NOT NULL AND req_item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY req_number, req_item
                           ORDER BY run_date, row_seq DESC, master_seq) = 1
