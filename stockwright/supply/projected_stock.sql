-- uses: clean_open_orders, clean_reservations, stock_summary
WITH days AS (
    SELECT material, coalesce(delivery_date, requirement_date, DATE '2025-06-02') AS plan_date,
           coalesce(sum(open_qty), 0) AS receipts, coalesce(sum(required_qty), 0) AS issues
    FROM (SELECT * FROM clean_open_orders UNION ALL BY NAME SELECT * FROM clean_reservations)
    WHERE material IS NOT NULL GROUP BY ALL
), projected AS (
    SELECT days.*, coalesce(stock_qty, 0)
               + sum(receipts - issues) OVER (PARTITION BY material ORDER BY plan_date)
               AS projected_qty
    FROM days LEFT JOIN stock_summary USING (material)
)
SELECT *, plan_date IS NOT DISTINCT FROM
              min(plan_date) FILTER (projected_qty < 0) OVER (PARTITION BY material)
              AS first_shortage
FROM projected
