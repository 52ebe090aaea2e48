-- uses: buy_list, clean_suppliers
WITH RECURSIVE owners AS (
    SELECT vendor_number AS owned, first(parent_number ORDER BY row_seq) AS owner
    FROM clean_suppliers GROUP BY vendor_number HAVING owner IS NOT NULL
), above (vendor_number, ancestor) AS (
    SELECT * FROM owners
    UNION SELECT vendor_number, owner FROM above JOIN owners ON ancestor = owned
), tops AS (
    SELECT vendor_number, min(ancestor) AS top FROM above
    WHERE ancestor NOT IN (SELECT owned FROM owners)
       OR ancestor IN (SELECT ancestor FROM above WHERE ancestor = vendor_number)
    GROUP BY vendor_number
)
SELECT coalesce(top, vendor_number) AS group_id, currency,
       count(DISTINCT vendor_number) AS n_suppliers, count(*) AS n_lines,
       coalesce(sum(line_value), 0) AS spend
FROM buy_list LEFT JOIN tops USING (vendor_number)
WHERE vendor_number IS NOT NULL GROUP BY ALL
