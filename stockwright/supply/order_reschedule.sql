-- uses: reservation_pegging
SELECT row_seq AS order_seq, material, po_number, open_qty, delivery_date,
       coalesce(pegged, 0) AS pegged_qty,
       if(needed < DATE '2025-06-02', DATE '2025-06-02', needed) AS need_date,
       CASE WHEN pegged_qty = 0 THEN 'unreserved'
            WHEN need_date IS NULL OR delivery_date IS NULL THEN 'review'
            WHEN delivery_date < DATE '2025-06-02' THEN 'overdue'
            WHEN delivery_date > need_date THEN 'expedite'
            WHEN delivery_date < need_date THEN 'postpone'
            ELSE 'keep' END AS action
FROM clean_open_orders
LEFT JOIN (SELECT order_seq AS row_seq, sum(pegged_qty) AS pegged, min(requirement_date) AS needed
           FROM reservation_pegging GROUP BY ALL) USING (row_seq)
WHERE material IS NOT NULL AND open_qty > 0
