SELECT * FROM (
    SELECT row_seq, cell_text(material) AS material, cell_text(from_uom) AS from_uom,
           cell_text(to_uom) AS to_uom, cell_number(factor) AS factor
    FROM unit_conversion
)
WHERE from_uom <> to_uom AND factor > 0
