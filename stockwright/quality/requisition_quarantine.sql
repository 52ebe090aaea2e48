-- uses: typed_requisitions, text_requisitions
SELECT * FROM (
    SELECT row_seq,
           unnest([
               if(t.material IS NULL, 'no_material', NULL),
               if(t.requested_qty IS NULL, 'unreadable_qty', NULL),
               if(t.requested_qty <= 0, 'nonpositive_qty', NULL),
               if(t.valuation_price IS NULL AND c.valuation_price IS NOT NULL, 'bad_price', NULL),
               if((t.delivery_date IS NULL AND c.delivery_date IS NOT NULL)
                  OR (t.request_date IS NULL AND c.request_date IS NOT NULL), 'bad_date', NULL),
               if(t.delivery_date < t.request_date, 'delivery_before_request', NULL),
               if(abs(t.requested_qty * t.valuation_price - t.total_value)
                  > 0.01 + 0.01 * abs(t.total_value), 'value_mismatch', NULL)]) AS reason,
           t.req_number, t.req_item
    FROM typed_requisitions t JOIN text_requisitions c USING (row_seq)
)
WHERE reason IS NOT NULL
