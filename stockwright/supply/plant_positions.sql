-- uses: clean_stock, clean_reservations
SELECT material, plant,
       coalesce(sum(unrestricted_stock), 0) AS stock_qty,
       coalesce(sum(required_qty), 0) AS reserved_qty
FROM (SELECT * FROM clean_stock UNION ALL BY NAME SELECT * FROM clean_reservations)
WHERE material IS NOT NULL GROUP BY material, plant
