-- uses: clean_requisitions, monthly_demand
SELECT currency, material, requested_value,
       coalesce(sum(requested_value) OVER ahead, 0)
           / sum(requested_value) OVER (PARTITION BY currency) AS share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc,
       variation,
       CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' WHEN variation > 1 THEN 'Z'
       END AS xyz
FROM (SELECT currency, material, sum(requested_qty * valuation_price) AS requested_value
      FROM clean_requisitions
      WHERE currency IS NOT NULL AND requested_qty > 0 AND valuation_price > 0 GROUP BY ALL)
LEFT JOIN (SELECT material, stddev_samp(demand_qty) / avg(demand_qty) AS variation
           FROM monthly_demand GROUP BY ALL) USING (material)
WINDOW ahead AS (PARTITION BY currency ORDER BY round(requested_value, 6) DESC, material
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
