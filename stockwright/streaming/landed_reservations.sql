-- uses: clean_reservations
SELECT * FROM clean_reservations JOIN (SELECT row_seq, loaded_at FROM reservations) USING (row_seq)
WHERE material IS NOT NULL
