-- uses: clean_requisitions, commodity_lookup
WITH prices AS (
    SELECT material, currency, uom_erp, commodity_name,
           date_trunc('month', request_date)::DATE AS month_start, median(valuation_price) AS price
    FROM clean_requisitions LEFT JOIN commodity_lookup USING (material)
    WHERE currency IS NOT NULL AND valuation_price > 0
      AND request_date BETWEEN DATE '2023-06-01' AND DATE '2025-05-31'
    GROUP BY ALL
), ratios AS (
    SELECT b.commodity_name, b.month_start, b.price / a.price AS ratio
    FROM prices a JOIN prices b
      ON a.material = b.material AND a.currency = b.currency
     AND a.uom_erp IS NOT DISTINCT FROM b.uom_erp
     AND a.month_start + INTERVAL 1 MONTH = b.month_start
), calendar AS (
    SELECT commodity_name,
           unnest(range(DATE '2023-06-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM (SELECT DISTINCT commodity_name FROM prices)
), links AS (
    SELECT c.commodity_name, c.month_start, count(ratio) AS n_matched,
           coalesce(median(ratio), 1) AS link
    FROM calendar c LEFT JOIN ratios r
      ON c.commodity_name IS NOT DISTINCT FROM r.commodity_name AND c.month_start = r.month_start
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY commodity_name ORDER BY month_start) AS price_index
FROM links
