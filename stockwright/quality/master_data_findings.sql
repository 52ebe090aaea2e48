-- uses: clean_material_master, clean_requisitions
WITH judged AS (
    SELECT material, count(*) AS n_master_rows,
           [if(count(*) > 1, 'repeated', NULL),
            if(count(DISTINCT (upper(material_type), upper(mrp_type), lead_time, safety_stock,
                               min_lot_size, rounding_value, max_stock)) > 1, 'conflicting', NULL),
            if(min(least(lead_time, safety_stock, min_lot_size, rounding_value, max_stock)) < 0,
               'negative_parameter', NULL),
            if(bool_or(max_stock > 0 AND max_stock < safety_stock), 'safety_above_max', NULL),
            if(bool_or(upper(mrp_type) = 'VB' AND safety_stock <= 0), 'vb_without_safety', NULL)
           ] AS findings
    FROM clean_material_master WHERE material IS NOT NULL GROUP BY material
)
SELECT material, finding, n_master_rows, coalesce(n, 0) AS n_requisitions
FROM (SELECT *, unnest(findings) AS finding FROM judged)
LEFT JOIN (SELECT material, count(*) AS n FROM clean_requisitions GROUP BY ALL) USING (material)
WHERE finding IS NOT NULL
