-- uses: full_plan
WITH comma AS (
    SELECT material, sum(cell_number(unrestricted_stock)) AS comma_stock
    FROM warehouse_stock GROUP BY material
), net AS (
    SELECT material,
           sum(greatest(coalesce(required_qty, 0) - coalesce(withdrawal_qty, 0), 0)) AS net_reserved
    FROM clean_reservations GROUP BY material
), varied AS (
    SELECT variant, plant, should_purchase = 'YES' AS was,
           if(variant = 'stock_comma', coalesce(comma_stock, 0), stock_qty) AS stock,
           if(variant = 'net_of_withdrawals', coalesce(net_reserved, 0), reserved_qty) AS reserved,
           open_qty + if(variant = 'without_own_quantity', 0, requested_qty) + stock AS coverage,
           coalesce(CASE WHEN variant = 'demand_test' THEN demand > coverage
                         WHEN upper(mrp_type) = 'VB'
                         THEN stock < safety_stock AND coverage < safety_stock
                         ELSE safety_stock + reserved > coverage END, false) AS becomes
    FROM (SELECT *, unnest(['stock_comma', 'net_of_withdrawals', 'without_own_quantity',
                            'demand_test']) AS variant FROM full_plan)
    LEFT JOIN comma USING (material) LEFT JOIN net USING (material)
)
SELECT variant, plant, count(*) AS n_rows,
       count(*) FILTER (was AND NOT becomes) AS yes_to_no,
       count(*) FILTER (becomes AND NOT was) AS no_to_yes
FROM varied GROUP BY variant, plant
