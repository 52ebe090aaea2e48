-- uses: buy_list
SELECT vendor_number, contract_name, plant, currency,
       date_trunc('week', need_by_date)::DATE AS week_start,
       min(need_by_date) AS deliver_by, count(*) AS n_lines,
       count(DISTINCT material) AS n_materials, coalesce(sum(line_value), 0) AS spend
FROM buy_list WHERE vendor_number IS NOT NULL GROUP BY ALL
