-- uses: similar_materials, stock_summary
WITH RECURSIVE links (a, b) AS (
    SELECT material_a, material_b FROM similar_materials
    UNION SELECT material_b, material_a FROM similar_materials
), reach (material, other) AS (
    SELECT a, a FROM links
    UNION SELECT material, b FROM reach JOIN links ON other = a
), members AS (
    SELECT material, min(other) AS group_id, count(*) AS group_size,
           coalesce(min(stock_qty), 0) AS stock_qty
    FROM reach LEFT JOIN stock_summary USING (material) GROUP BY material
)
SELECT *, sum(stock_qty) OVER (PARTITION BY group_id) AS group_stock_qty FROM members
