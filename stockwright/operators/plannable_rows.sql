-- uses: text_requisitions
SELECT * FROM text_requisitions WHERE material IS NOT NULL
