-- uses: buy_list
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY row_seq, master_seq) AS place FROM buy_list
), blocks AS (
    SELECT *, min(place) OVER block AS first_place, count(*) OVER block AS n_lines,
           min(need_by_date) OVER block AS block_need_by
    FROM lines WINDOW block AS (PARTITION BY req_number, if(req_number IS NULL, place, 0))
)
SELECT row_seq, master_seq, req_number,
       dense_rank() OVER (ORDER BY first_place) AS block_no,
       row_number() OVER (PARTITION BY first_place ORDER BY place) AS line_no,
       n_lines, block_need_by,
       2 + block_no + row_number() OVER (ORDER BY first_place, place) AS record_no
FROM blocks
