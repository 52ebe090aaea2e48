-- uses: material_positions
SELECT material, stock_qty, reserved_qty, open_qty, requested_qty,
       open_qty + requested_qty + stock_qty AS available_coverage,
       demand,
       greatest(demand - available_coverage, 0) AS net_requirement,
       CASE WHEN net_requirement = 0 THEN 0
            WHEN min_lot_size > net_requirement THEN min_lot_size
            WHEN rounding_value > 1 THEN ceil(net_requirement / rounding_value) * rounding_value
            ELSE net_requirement END AS purchase_suggestion
FROM material_positions
