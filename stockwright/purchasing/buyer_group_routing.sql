-- uses: buy_list, commodity_entries
SELECT row_seq, master_seq, commodity_name, buyer_group,
       coalesce(owner, buyer_group) AS routed_group,
       CASE WHEN owner IS NOT NULL THEN 'commodity'
            WHEN buyer_group IS NOT NULL THEN 'requisition'
            ELSE 'none' END AS basis,
       routed_group IS DISTINCT FROM buyer_group AS rerouted
FROM buy_list LEFT JOIN commodity_entries USING (commodity_name)
