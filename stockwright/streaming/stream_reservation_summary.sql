-- uses: reservation_summary, landed_reservations
SELECT * FROM reservation_summary
JOIN (SELECT material, count(*) AS n_rows, max(loaded_at) AS last_loaded_at
      FROM landed_reservations GROUP BY material) USING (material)
