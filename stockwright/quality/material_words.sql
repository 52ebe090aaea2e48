-- uses: first_master_rows
SELECT *, count(*) OVER (PARTITION BY material) AS size
FROM (SELECT DISTINCT material,
             unnest(regexp_split_to_array(lower(description), '[ \t\r\n]')) AS word
      FROM first_master_rows)
WHERE word <> ''
