-- uses: typed_requisitions
SELECT typed.* EXCLUDE (loaded_at) REPLACE (
           cell_text(raw.requested_qty) AS requested_qty,
           cell_text(raw.valuation_price) AS valuation_price,
           cell_text(raw.total_value) AS total_value,
           cell_text(raw.delivery_date) AS delivery_date,
           cell_text(raw.request_date) AS request_date)
FROM typed_requisitions typed JOIN requisitions raw USING (row_seq)
