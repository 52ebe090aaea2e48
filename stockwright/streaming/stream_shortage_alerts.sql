-- uses: landed_reservations, stock_summary, open_order_summary
SELECT * FROM (
    SELECT material, row_seq, loaded_at,
           coalesce(stock_qty, 0) + coalesce(open_qty, 0) AS supply_qty,
           sum(required_qty) OVER (PARTITION BY material ORDER BY loaded_at, row_seq)
               AS reserved_so_far
    FROM landed_reservations
    LEFT JOIN stock_summary USING (material) LEFT JOIN open_order_summary USING (material)
    WHERE required_qty > 0
)
WHERE reserved_so_far > supply_qty
QUALIFY row_number() OVER (PARTITION BY material ORDER BY loaded_at, row_seq) = 1
