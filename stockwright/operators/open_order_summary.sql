-- uses: clean_open_orders
SELECT material, sum(open_qty) AS open_qty, max(delivery_date) AS po_delivery_date
FROM clean_open_orders WHERE material IS NOT NULL GROUP BY material
