-- uses: load_file_export
SELECT * FROM load_file_export
