-- uses: full_plan, plant_positions
SELECT * EXCLUDE (need) FROM (
    SELECT row_seq, master_seq, material, plant, stock_qty, reserved_qty,
           open_qty + requested_qty + stock_qty AS available_coverage,
           CASE WHEN upper(material_type) = 'UNBW' THEN max_stock
                WHEN upper(mrp_type) = 'PD' THEN reserved_qty + safety_stock
                ELSE max_stock + reserved_qty END AS demand,
           if(CASE WHEN upper(mrp_type) = 'VB'
                   THEN stock_qty < safety_stock AND available_coverage < safety_stock
                   ELSE safety_stock + reserved_qty > available_coverage END,
              'YES', 'NO') AS should_purchase,
           if(should_purchase = 'YES', greatest(demand - available_coverage, 0), 0) AS need,
           CASE WHEN need = 0 THEN 0
                WHEN min_lot_size > need THEN min_lot_size
                WHEN rounding_value > 1 THEN ceil(need / rounding_value) * rounding_value
                ELSE need END AS purchase_suggestion,
           pooled_decision
    FROM (
        SELECT p.* EXCLUDE (stock_qty, reserved_qty, available_coverage, demand, should_purchase),
               should_purchase AS pooled_decision,
               coalesce(own.stock_qty, 0) AS stock_qty,
               coalesce(own.reserved_qty, 0) AS reserved_qty
        FROM full_plan p LEFT JOIN plant_positions own
          ON p.material = own.material AND p.plant IS NOT DISTINCT FROM own.plant
    )
)
