-- uses: buy_lines, usable_conversions
WITH chosen AS (
    SELECT b.*, if(from_uom = uom_erp, factor, 1 / factor) AS found
    FROM (SELECT DISTINCT material, uom_erp, uom_target FROM buy_lines) b
    JOIN usable_conversions c
      ON list_sort([from_uom, to_uom]) = list_sort([uom_erp, uom_target])
     AND coalesce(c.material, b.material) = b.material
    QUALIFY row_number() OVER (PARTITION BY b.material, uom_erp, uom_target
                               ORDER BY c.material IS NULL, row_seq) = 1
)
SELECT row_seq, master_seq, material, uom_erp, uom_target,
       CASE WHEN NOT uom_review THEN 'same' WHEN found > 0 THEN 'converted' ELSE 'unresolved' END
           AS status,
       if(uom_review, found, 1) AS factor,
       quantity * factor AS target_qty,
       price / factor AS target_price
FROM buy_lines LEFT JOIN chosen USING (material, uom_erp, uom_target)
