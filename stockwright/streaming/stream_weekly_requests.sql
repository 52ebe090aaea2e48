-- uses: typed_requisitions
SELECT date_trunc('week', request_date)::DATE AS week_start, plant, currency, count(*) AS n_items,
       coalesce(sum(requested_qty * valuation_price)
                    FILTER (requested_qty > 0 AND valuation_price > 0), 0) AS requested_value,
       count(*) FILTER (loaded_at::DATE - request_date > 7) AS n_late
FROM typed_requisitions WHERE material IS NOT NULL AND request_date IS NOT NULL GROUP BY ALL
