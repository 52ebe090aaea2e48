-- uses: clean_requisitions
SELECT DISTINCT * EXCLUDE (row_seq) FROM clean_requisitions
