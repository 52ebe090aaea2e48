WITH deliveries AS (
    SELECT DISTINCT file_id, folder, received_at,
           nullif(regexp_extract(
               file_name, '^(requisitions|reservations|stock|orders|materials)\.(xlsx|csv)$', 1
           ), '') AS kind
    FROM export_files
), complete AS (
    SELECT folder, max(first_at) AS complete_at
    FROM (SELECT folder, kind, min(received_at) AS first_at FROM deliveries GROUP BY ALL)
    WHERE kind IS NOT NULL GROUP BY folder HAVING count(*) = 5
)
SELECT folder, count(*) AS n_deliveries, count(DISTINCT kind)::INTEGER AS n_erp_kinds, complete_at,
       count(kind) FILTER (received_at > complete_at) AS n_after_complete
FROM deliveries LEFT JOIN complete USING (folder) GROUP BY folder, complete_at
