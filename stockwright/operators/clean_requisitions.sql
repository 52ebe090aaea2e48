-- uses: typed_requisitions
SELECT * EXCLUDE (loaded_at) FROM typed_requisitions WHERE material IS NOT NULL
