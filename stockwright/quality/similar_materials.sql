-- uses: material_words
SELECT a.material AS material_a, b.material AS material_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM material_words a JOIN material_words b ON a.word = b.word AND a.material < b.material
GROUP BY a.material, b.material, a.size, b.size HAVING similarity >= 0.8
