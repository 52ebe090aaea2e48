-- uses: material_positions, monthly_demand
SELECT material, coalesce(per_day, 0) AS daily_demand,
       greatest(stock_qty, 0) / per_day AS stock_days,
       greatest(stock_qty + open_qty, 0) / per_day AS supply_days,
       lead_time,
       CASE WHEN per_day IS NULL THEN 'no_demand'
            WHEN supply_days < lead_time THEN 'order_now'
            WHEN stock_days < lead_time THEN 'awaiting_orders'
            ELSE 'covered' END AS risk
FROM material_positions
LEFT JOIN (SELECT material, sum(demand_qty) / 24 / 30 AS per_day FROM monthly_demand GROUP BY ALL)
    USING (material)
