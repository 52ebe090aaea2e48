-- uses: clean_requisitions
WITH baskets AS (
    SELECT req_number, material, count(*) OVER (PARTITION BY material) AS n
    FROM clean_requisitions WHERE req_number IS NOT NULL GROUP BY req_number, material
)
SELECT a.material AS material_a, b.material AS material_b, count(*) AS n_both, a.n AS n_a,
       b.n AS n_b, count(*) * (SELECT count(DISTINCT req_number) FROM baskets) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.req_number = b.req_number AND a.material < b.material
GROUP BY a.material, b.material, a.n, b.n HAVING count(*) >= 3
