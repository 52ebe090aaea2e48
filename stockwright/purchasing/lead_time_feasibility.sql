-- uses: buy_lines
SELECT row_seq, master_seq, material, need_by_date,
       greatest(least(ceil(lead_time), 999), if(contract_name IS NULL, 19, 0))::INTEGER
           AS lead_days,
       run_date + lead_days AS earliest_delivery,
       need_by_date - lead_days AS order_by_date,
       if(need_by_date IS NULL, NULL, greatest(earliest_delivery - need_by_date, 0))::INTEGER
           AS days_late
FROM buy_lines
