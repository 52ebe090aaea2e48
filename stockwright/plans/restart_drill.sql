-- uses: weekly_plans
SELECT run_date,
       count(*) FILTER (kept) AS audit_rows,
       count(*) FILTER (kept AND should_purchase = 'YES') AS yes_rows,
       coalesce(sum(converted_qty) FILTER (kept AND should_purchase = 'YES'), 0) AS yes_qty,
       2 + 2 * yes_rows AS load_records
FROM (VALUES (DATE '2025-05-19'), (DATE '2025-05-26'), (DATE '2025-06-02')) AS runs (run_date)
LEFT JOIN (SELECT * FROM weekly_plans WHERE NOT whole) USING (run_date)
GROUP BY run_date
