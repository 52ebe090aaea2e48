-- uses: clean_reservations
WITH counted AS (
    SELECT material, date_trunc('month', requirement_date)::DATE AS month_start,
           sum(required_qty) AS quantity
    FROM clean_reservations
    WHERE material IS NOT NULL AND required_qty > 0
      AND requirement_date BETWEEN DATE '2023-06-01' AND DATE '2025-05-31'
    GROUP BY ALL
), calendar AS (
    SELECT material,
           unnest(range(DATE '2023-06-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM (SELECT DISTINCT material FROM counted)
)
SELECT material, month_start, coalesce(quantity, 0) AS demand_qty,
       avg(demand_qty) OVER (PARTITION BY material ORDER BY month_start ROWS 2 PRECEDING)
           AS moving_avg
FROM calendar LEFT JOIN counted USING (material, month_start)
