-- uses: audit_table_write
SELECT * FROM audit_table_write
