-- uses: clean_requisitions
SELECT row_seq, req_number, material, plant, requested_qty,
       lag(row_seq) OVER alike AS previous_seq,
       lag(req_number) OVER alike AS previous_req_number,
       (request_date - lag(request_date) OVER alike)::INTEGER AS gap_days
FROM clean_requisitions
WHERE req_number IS NOT NULL AND plant IS NOT NULL AND request_date IS NOT NULL
  AND requested_qty > 0
WINDOW alike AS (PARTITION BY material, plant, requested_qty ORDER BY request_date, row_seq)
QUALIFY previous_req_number <> req_number AND gap_days <= 7
