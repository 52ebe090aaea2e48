-- uses: full_plan
SELECT rule, action, n_rows, n_rows || ' item(s) ' || wording || '.' AS message
FROM (
    SELECT 'past_date' AS rule, 'adjusted' AS action, count(*) AS n_rows,
           'were needed in the past and moved to 2025-06-21' AS wording
    FROM full_plan WHERE past_date
    UNION ALL
    SELECT 'spot_lead_time', 'adjusted', count(*),
           'had no contract and under 19 days of notice, and moved to 2025-06-21'
    FROM full_plan WHERE spot_lead_time
    UNION ALL
    SELECT 'nonpositive_qty', 'removed', count(*), 'had a quantity of 0 or less and were removed'
    FROM full_plan WHERE NOT kept
    UNION ALL
    SELECT 'uom_review', 'flagged', count(*), 'have a unit that needs converting'
    FROM full_plan WHERE kept AND uom_review
    UNION ALL
    SELECT 'no_supplier', 'flagged', count(*), 'have no supplier'
    FROM full_plan WHERE kept AND no_supplier
)
WHERE n_rows > 0
