-- uses: buy_list
SELECT class_name, criticality, currency, count(*) AS n_lines,
       count(DISTINCT material) AS n_materials,
       count(*) FILTER (vendor_number IS NULL) AS n_no_supplier,
       coalesce(sum(line_value), 0) AS spend
FROM buy_list
LEFT JOIN (SELECT material, cell_text(class_name) AS class_name,
                  cell_text(criticality) AS criticality
           FROM material_class
           QUALIFY row_number() OVER (PARTITION BY material ORDER BY row_seq) = 1) USING (material)
GROUP BY class_name, criticality, currency
