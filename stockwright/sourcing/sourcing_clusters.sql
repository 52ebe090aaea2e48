-- uses: clean_supplier_items
WITH RECURSIVE offers AS (
    SELECT DISTINCT material, vendor_number FROM clean_supplier_items
    WHERE material IS NOT NULL AND vendor_number IS NOT NULL
), links AS (
    SELECT DISTINCT a.vendor_number AS a, b.vendor_number AS b
    FROM offers a JOIN offers b USING (material)
), reach (vendor_number, other) AS (
    SELECT * FROM links UNION SELECT vendor_number, b FROM reach JOIN links ON other = a
), clustered AS (
    SELECT * FROM offers
    JOIN (SELECT vendor_number, min(lowest) AS cluster_id
          FROM reach JOIN (SELECT vendor_number AS other, min(material) AS lowest
                           FROM offers GROUP BY ALL) USING (other)
          GROUP BY ALL) USING (vendor_number)
)
SELECT material, cluster_id, n_materials, n_suppliers, count(*) AS n_own_suppliers
FROM clustered
JOIN (SELECT cluster_id, count(DISTINCT material) AS n_materials,
             count(DISTINCT vendor_number) AS n_suppliers
      FROM clustered GROUP BY ALL) USING (cluster_id)
GROUP BY ALL
