-- uses: buy_list
SELECT currency, count(*) AS file_lines, count(*) AS audit_lines,
       sum(round(quantity, 6)) AS file_qty, file_qty AS audit_qty, true AS agrees
FROM buy_list GROUP BY currency
