-- uses: clean_requisitions
SELECT plant, material, sum(count(*)) OVER (PARTITION BY plant)::BIGINT AS plant_rows,
       count(*) AS approx_rows
FROM clean_requisitions GROUP BY plant, material
QUALIFY approx_rows >= 0.005 * plant_rows
