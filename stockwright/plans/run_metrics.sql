-- uses: clean_requisitions, reservation_summary, full_plan
SELECT 'requisition_rows' AS metric, count(*) AS n_rows FROM clean_requisitions
UNION ALL SELECT 'reserved_materials', count(*) FROM reservation_summary
UNION ALL SELECT 'stocked_materials', count(*) FROM stock_summary
UNION ALL SELECT 'ordered_materials', count(*) FROM open_order_summary
UNION ALL SELECT 'master_rows', count(*) FROM material_master
UNION ALL SELECT 'consolidated_rows', count(*) FROM full_plan
UNION ALL SELECT 'yes_rows', count(*) FROM full_plan WHERE should_purchase = 'YES'
UNION ALL SELECT 'validated_rows', count(*) FROM full_plan WHERE kept
UNION ALL SELECT 'exported_items', count(*) FROM full_plan WHERE kept AND should_purchase = 'YES'
