-- uses: full_plan
SELECT *,
       final_requirement_date AS need_by_date,
       requested_qty AS quantity,
       valuation_price AS price,
       requested_qty * valuation_price AS line_value
FROM full_plan WHERE kept AND should_purchase = 'YES'
