-- uses: clean_requisitions
SELECT row_seq, material, currency, uom_erp, valuation_price,
       median(valuation_price) OVER peers AS median_price,
       count(*) OVER peers AS n_peers,
       valuation_price / median_price AS ratio
FROM clean_requisitions WHERE valuation_price > 0
WINDOW peers AS (PARTITION BY material, currency, uom_erp)
QUALIFY n_peers >= 5 AND valuation_price NOT BETWEEN median_price / 4 AND median_price * 4
