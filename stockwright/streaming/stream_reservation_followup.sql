-- uses: landed_reservations, typed_requisitions
SELECT r.row_seq AS reservation_seq, r.material, r.plant, q.row_seq AS requisition_seq,
       (epoch_us(q.loaded_at) - epoch_us(r.loaded_at)) // 1000000 AS wait_seconds
FROM landed_reservations r
LEFT JOIN typed_requisitions q
  ON r.material = q.material AND r.plant = q.plant
 AND q.loaded_at BETWEEN r.loaded_at AND r.loaded_at + INTERVAL 336 HOUR
QUALIFY row_number() OVER (PARTITION BY r.row_seq ORDER BY q.loaded_at, q.row_seq) = 1
