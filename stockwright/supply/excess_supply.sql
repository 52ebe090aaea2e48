-- uses: material_positions
SELECT material, stock_qty, open_qty, demand,
       stock_qty + open_qty - demand AS excess_qty,
       greatest(least(excess_qty, open_qty), 0) AS cancellable_qty,
       requirement_date AS last_required,
       stock_qty > 0 AND coalesce(requirement_date < DATE '2024-06-02', true) AS idle
FROM material_positions WHERE excess_qty > 0
