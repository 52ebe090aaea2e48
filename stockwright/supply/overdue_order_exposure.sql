-- uses: full_plan
SELECT row_seq, master_seq, material, requested_qty, overdue_qty, last_due,
       CASE WHEN need = 0 THEN 0
            WHEN min_lot_size > need THEN min_lot_size
            WHEN rounding_value > 1 THEN ceil(need / rounding_value) * rounding_value
            ELSE need END AS suggestion_if_lost
FROM (
    SELECT *, available_coverage - overdue_qty AS sure, greatest(demand - sure, 0) AS need
    FROM full_plan
    JOIN (SELECT material, sum(open_qty) AS overdue_qty, max(delivery_date) AS last_due
          FROM clean_open_orders WHERE delivery_date < DATE '2025-06-02' GROUP BY material)
        USING (material)
)
WHERE should_purchase = 'NO' AND requested_qty > 0
  AND CASE WHEN upper(mrp_type) = 'VB' THEN stock_qty < safety_stock AND sure < safety_stock
           ELSE safety_stock + reserved_qty > sure END
