-- Walks every chain that visits no unit twice.
-- uses: usable_conversions
WITH RECURSIVE steps AS (
    SELECT material, from_uom, to_uom, arg_min(factor, row_seq) AS factor
    FROM usable_conversions WHERE material IS NOT NULL GROUP BY ALL
), chains AS (
    SELECT material, from_uom, to_uom, 1 AS hops, factor, [from_uom, to_uom] AS seen FROM steps
    UNION ALL
    SELECT c.material, c.from_uom, s.to_uom, hops + 1, c.factor * s.factor, seen || [s.to_uom]
    FROM chains c JOIN steps s ON c.material = s.material AND c.to_uom = s.from_uom
    WHERE NOT list_contains(seen, s.to_uom)
)
SELECT * EXCLUDE (seen) FROM chains
QUALIFY row_number() OVER (PARTITION BY material, from_uom, to_uom ORDER BY hops, factor) = 1
