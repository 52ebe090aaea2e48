-- uses: buy_list
SELECT (3 - grouping(plant) - grouping(buyer_group) - grouping(commodity_name))::INTEGER AS depth,
       currency, plant, buyer_group, commodity_name, count(*) AS n_lines,
       count(DISTINCT material) AS n_materials,
       coalesce(sum(line_value), 0) AS spend,
       coalesce(sum(line_value) FILTER (contract_name IS NULL), 0) AS spot_spend
FROM buy_list GROUP BY currency, ROLLUP (plant, buyer_group, commodity_name)
