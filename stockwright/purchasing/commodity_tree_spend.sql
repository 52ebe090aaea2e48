-- uses: buy_list, commodity_entries
WITH RECURSIVE toward (own, category) AS (
    SELECT commodity_name, commodity_name FROM buy_list
    UNION
    SELECT own, parent FROM toward JOIN commodity_entries ON category = commodity_name
    WHERE parent IS NOT NULL
)
SELECT category AS commodity_name, currency, count(*) AS n_lines,
       coalesce(sum(line_value) FILTER (own = category), 0) AS own_spend,
       coalesce(sum(line_value), 0) AS total_spend
FROM buy_list JOIN toward ON commodity_name = own GROUP BY category, currency
