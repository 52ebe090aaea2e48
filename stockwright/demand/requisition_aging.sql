-- uses: clean_requisitions
SELECT mrp_planner, buyer_group, count(*) AS n_items,
       count(*) FILTER (age < 8) AS n_to_7,
       count(*) FILTER (age >= 8 AND age < 31) AS n_8_to_30,
       count(*) FILTER (age >= 31 AND age < 91) AS n_31_to_90,
       count(*) FILTER (age >= 91) AS n_over_90,
       count(*) - count(age) AS n_undated,
       count(*) FILTER (delivery_date < DATE '2025-06-02') AS n_overdue,
       min(request_date) AS oldest_request
FROM (SELECT *, DATE '2025-06-02' - request_date AS age FROM clean_requisitions)
GROUP BY mrp_planner, buyer_group
