-- uses: typed_requisitions, material_words
WITH requests AS (
    SELECT * FROM typed_requisitions WHERE material IS NULL AND description IS NOT NULL
), request_words AS (
    SELECT *, count(*) OVER (PARTITION BY row_seq) AS size
    FROM (SELECT DISTINCT row_seq,
                 unnest(regexp_split_to_array(lower(description), '[ \t\r\n]')) AS word
          FROM requests)
    WHERE word <> ''
), best AS (
    SELECT row_seq, material AS proposed_material,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM request_words a JOIN material_words b USING (word)
    GROUP BY row_seq, material, a.size, b.size HAVING similarity >= 0.8
    QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY similarity DESC, material) = 1
)
SELECT row_seq, proposed_material, similarity FROM requests LEFT JOIN best USING (row_seq)
