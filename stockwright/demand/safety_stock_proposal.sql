-- uses: monthly_demand, first_master_rows
SELECT material, avg(demand_qty) AS mean_demand, stddev_samp(demand_qty) AS sd_demand,
       safety_stock AS current_safety,
       1.645 * sd_demand * sqrt(greatest(lead_time, 0) / 30) AS proposed_safety,
       mean_demand * greatest(lead_time, 0) / 30 + proposed_safety AS proposed_reorder_point
FROM monthly_demand JOIN first_master_rows USING (material)
GROUP BY material, safety_stock, lead_time
