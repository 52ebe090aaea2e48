-- uses: full_plan
SELECT safety_percent, currency,
       count(*) FILTER (bought) AS n_to_buy,
       count(DISTINCT material) FILTER (bought) AS n_materials,
       coalesce(sum(requested_qty * valuation_price) FILTER (bought), 0) AS spend
FROM (
    SELECT *, safety_stock * safety_percent / 100 AS safety,
           requested_qty > 0
           AND CASE WHEN upper(mrp_type) = 'VB'
                    THEN stock_qty < safety AND available_coverage < safety
                    ELSE safety + reserved_qty > available_coverage END AS bought
    FROM (SELECT *, unnest([0, 50, 100, 150, 200]) AS safety_percent FROM full_plan)
)
GROUP BY safety_percent, currency
