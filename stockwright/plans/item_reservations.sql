-- uses: full_plan
SELECT DISTINCT row_seq, material, reserved_qty, reservation_number, requirement_date, cost_center
FROM full_plan
