WITH columns (table_name, names) AS (
    VALUES ('requisitions', ['requested_qty', 'valuation_price', 'total_value', 'delivery_date',
                             'request_date']),
           ('reservations', ['requirement_date', 'required_qty', 'withdrawal_qty']),
           ('warehouse_stock', ['unrestricted_stock']),
           ('open_orders', ['order_value', 'open_qty', 'delivery_date']),
           ('material_master', ['lead_time', 'reorder_point', 'safety_stock', 'min_lot_size',
                                'rounding_value', 'max_stock'])
), source_rows (table_name, cells) AS (
    SELECT 'requisitions',
           [requested_qty, valuation_price, total_value, delivery_date, request_date]
    FROM requisitions
    UNION ALL
    SELECT 'reservations', [requirement_date, required_qty, withdrawal_qty] FROM reservations
    UNION ALL
    SELECT 'warehouse_stock', [unrestricted_stock] FROM warehouse_stock
    UNION ALL
    SELECT 'open_orders', [order_value, open_qty, delivery_date] FROM open_orders
    UNION ALL
    SELECT 'material_master',
           [lead_time, reorder_point, safety_stock, min_lot_size, rounding_value, max_stock]
    FROM material_master
), judged AS (
    SELECT table_name, column_name, cell, count(*) AS n,
           cell_text(cell) IS NULL AS missing,
           NOT missing AND CASE
               WHEN column_name LIKE '%date' THEN cell_date(cell) IS NULL
               WHEN column_name = 'unrestricted_stock' AND contains(cell, ',') THEN true
               ELSE cell_number(cell) IS NULL END AS bad
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(cells) AS cell
          FROM columns JOIN source_rows USING (table_name))
    GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (missing), 0)::BIGINT AS n_missing,
       coalesce(sum(n) FILTER (bad), 0)::BIGINT AS n_bad,
       first(cell ORDER BY n DESC, cell) FILTER (bad) AS commonest_bad
FROM (SELECT table_name, unnest(names) AS column_name FROM columns)
LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name
