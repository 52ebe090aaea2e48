-- uses: buy_lines
WITH rates AS (
    SELECT * FROM (
        SELECT row_seq, cell_text(currency) AS currency, cell_date(rate_date) AS day,
               cell_number(units_per_usd) AS rate
        FROM exchange_rates
    )
    WHERE rate > 0
), valued AS (
    SELECT commodity_name, vendor_number, currency,
           line_value / if(currency = 'USD', 1, (
               SELECT arg_max(rate, (day, row_seq)) FROM rates r
               WHERE r.currency = b.currency AND day <= b.request_date)) AS at_request,
           line_value / if(currency = 'USD', 1, (
               SELECT arg_max(rate, (day, row_seq)) FROM rates r
               WHERE r.currency = b.currency AND day <= DATE '2025-06-02')) AS at_run
    FROM buy_lines b
)
SELECT commodity_name, vendor_number, count(*) AS n_lines,
       count(DISTINCT currency) AS n_currencies,
       count(*) - count(at_request + at_run) AS n_unvalued,
       coalesce(sum(at_request) FILTER (at_run IS NOT NULL), 0) AS usd_at_request,
       coalesce(sum(at_run) FILTER (at_request IS NOT NULL), 0) AS usd_at_run
FROM valued GROUP BY commodity_name, vendor_number
