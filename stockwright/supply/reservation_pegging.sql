-- Sets every reservation against every supply of its material.
-- uses: clean_reservations, clean_open_orders, stock_summary
WITH demands AS (
    SELECT *, sum(required_qty) OVER (PARTITION BY material
                                      ORDER BY requirement_date NULLS LAST, row_seq) AS upto
    FROM clean_reservations WHERE material IS NOT NULL AND required_qty > 0
), supplies AS (
    SELECT *, sum(open_qty) OVER (PARTITION BY material
                                  ORDER BY source DESC, delivery_date NULLS LAST, row_seq) AS upto
    FROM (SELECT 'order' AS source, * FROM clean_open_orders
          UNION ALL BY NAME
          SELECT 'stock' AS source, material, stock_qty AS open_qty FROM stock_summary)
    WHERE open_qty > 0
)
SELECT d.row_seq AS reservation_seq, source, s.row_seq AS order_seq, material, requirement_date,
       least(d.upto, s.upto) - greatest(d.upto - required_qty, s.upto - open_qty) AS pegged_qty
FROM demands d JOIN supplies s USING (material) WHERE pegged_qty > 0
UNION ALL
SELECT row_seq, 'short', NULL, material, requirement_date,
       least(required_qty, upto - coalesce(supply, 0)) AS rest
FROM demands
LEFT JOIN (SELECT material, sum(open_qty) AS supply FROM supplies GROUP BY ALL) USING (material)
WHERE rest > 0
