-- Compares every typed name with every listed one.
-- uses: clean_requisitions, clean_suppliers
WITH names AS (
    SELECT *, list_filter(regexp_split_to_array(replace(lower(vendor_name), '.', ''), '[ \t\r\n]'),
                          lambda word: word <> '') AS words,
           array_to_string(if(words[-1] IN ('ltda', 'ltd', 'inc', 'sa', 'gmbh'), words[:-2], words),
                           ' ') AS folded
    FROM (SELECT vendor_name, count(*) AS n_rows FROM clean_requisitions GROUP BY ALL
          UNION ALL BY NAME
          SELECT * FROM clean_suppliers)
    WHERE vendor_name IS NOT NULL
), near AS (
    SELECT a.vendor_name, b.vendor_number, (a.folded <> b.folded)::INTEGER AS edits
    FROM names a JOIN names b
      ON a.n_rows IS NOT NULL AND b.n_rows IS NULL AND a.folded <> '' AND b.folded <> ''
     AND levenshtein(a.folded, b.folded) <= 4
    WHERE list_bool_or(list_transform(range(length(a.folded) + 1), lambda i:
              left(a.folded, i) = left(b.folded, i)
              AND list_has_any([a.folded[i + 1:], a.folded[i + 2:]],
                               [b.folded[i + 1:], b.folded[i + 2:]])))
    QUALIFY row_number() OVER (PARTITION BY a.vendor_name ORDER BY edits, b.row_seq) = 1
)
SELECT vendor_name, n_rows, near.vendor_number, edits
FROM names LEFT JOIN near USING (vendor_name) WHERE n_rows IS NOT NULL
