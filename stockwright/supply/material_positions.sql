-- uses: first_master_rows, stock_summary, reservation_summary, open_order_summary
-- uses: clean_requisitions
SELECT *,
       CASE WHEN upper(material_type) = 'UNBW' THEN max_stock
            WHEN upper(mrp_type) = 'PD' THEN reserved_qty + safety_stock
            ELSE max_stock + reserved_qty END AS demand
FROM (
    SELECT * REPLACE (coalesce(stock_qty, 0) AS stock_qty,
                      coalesce(reserved_qty, 0) AS reserved_qty,
                      coalesce(open_qty, 0) AS open_qty,
                      coalesce(requested_qty, 0) AS requested_qty,
                      coalesce(n_requisitions, 0) AS n_requisitions)
    FROM first_master_rows
    LEFT JOIN stock_summary USING (material)
    LEFT JOIN reservation_summary USING (material)
    LEFT JOIN open_order_summary USING (material)
    LEFT JOIN (SELECT material, sum(requested_qty) AS requested_qty, count(*) AS n_requisitions
               FROM clean_requisitions WHERE requested_qty > 0 GROUP BY material) USING (material)
)
