-- uses: clean_reservations
SELECT material,
       coalesce(sum(required_qty), 0) AS reserved_qty,
       arg_max(reservation_number, row_seq) AS reservation_number,
       max(requirement_date) AS requirement_date,
       arg_max(cost_center, row_seq) AS cost_center
FROM clean_reservations WHERE material IS NOT NULL GROUP BY material
