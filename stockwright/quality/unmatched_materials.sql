WITH codes AS (
    SELECT *, ltrim(translate(regexp_replace(material, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                              'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')
               AS folded
    FROM (
        SELECT 'requisitions' AS table_name, material FROM requisitions
        UNION ALL SELECT 'reservations', material FROM reservations
        UNION ALL SELECT 'warehouse_stock', material FROM warehouse_stock
        UNION ALL SELECT 'open_orders', material FROM open_orders
        UNION ALL SELECT 'supplier_item_list', material FROM supplier_item_list
        UNION ALL SELECT 'item_list', material FROM item_list
        UNION ALL SELECT 'master', material FROM material_master
    )
    WHERE cell_text(material) IS NOT NULL
), master AS (SELECT * FROM codes WHERE table_name = 'master')
SELECT table_name, material, count(*) AS n_rows, min(likely) AS likely_material
FROM codes
LEFT JOIN (SELECT folded, min(material) AS likely FROM master WHERE folded <> '' GROUP BY ALL)
    USING (folded)
WHERE material NOT IN (SELECT material FROM master)
GROUP BY table_name, material
