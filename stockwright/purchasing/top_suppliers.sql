-- uses: buy_list
WITH shares AS (
    SELECT commodity_name, currency, vendor_number, sum(line_value) AS spend,
           spend / sum(spend) OVER (PARTITION BY commodity_name, currency) AS share
    FROM buy_list WHERE vendor_number IS NOT NULL AND line_value > 0
    GROUP BY commodity_name, currency, vendor_number
)
SELECT commodity_name, currency,
       row_number() OVER (market ORDER BY round(spend, 6) DESC, vendor_number)::INTEGER AS place,
       vendor_number, spend, share, sum(share * share) OVER market AS concentration
FROM shares WINDOW market AS (PARTITION BY commodity_name, currency)
QUALIFY place <= 5
