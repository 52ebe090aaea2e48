-- uses: clean_stock
SELECT material, sum(unrestricted_stock) AS stock_qty
FROM clean_stock WHERE material IS NOT NULL GROUP BY material
