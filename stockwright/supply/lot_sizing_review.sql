-- uses: buy_lines
SELECT material_group,
       CASE WHEN theoretical_suggestion = 0 THEN 'none'
            WHEN min_lot_size > theoretical_suggestion THEN 'min_lot'
            WHEN rounding_value > 1 THEN 'rounded'
            ELSE 'exact' END AS lot_rule,
       count(*) AS n_lines,
       count(*) FILTER (quantity < purchase_suggestion) AS n_under,
       count(*) FILTER (quantity = purchase_suggestion) AS n_equal,
       count(*) FILTER (quantity > purchase_suggestion) AS n_over,
       count(*) FILTER (quantity < min_lot_size) AS n_below_min_lot
FROM buy_lines GROUP BY ALL
