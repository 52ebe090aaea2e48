-- The whole plan with all its columns, four times: as each of three weekly runs saw the tables, and
-- for the last run date from all rows (whole is true).
-- uses: typed_requisitions, clean_reservations, stock_summary, open_order_summary
-- uses: clean_material_master, clean_supplier_items, commodity_lookup
WITH runs (run_date, whole) AS (
    VALUES (DATE '2025-05-19', false), (DATE '2025-05-26', false),
           (DATE '2025-06-02', false), (DATE '2025-06-02', true)
), items AS (
    SELECT * FROM runs JOIN typed_requisitions ON whole OR loaded_at < run_date
    WHERE material IS NOT NULL
), reserved AS (
    SELECT run_date, whole, material,
           sum(required_qty) AS reserved_qty,
           arg_max(reservation_number, row_seq) AS reservation_number,
           max(requirement_date) AS requirement_date,
           arg_max(cost_center, row_seq) AS cost_center
    FROM clean_reservations JOIN (SELECT row_seq, loaded_at FROM reservations) USING (row_seq)
    JOIN runs ON whole OR loaded_at < run_date
    GROUP BY ALL
), sourced AS (
    SELECT * EXCLUDE (row_seq, loaded_at)
    FROM runs JOIN clean_supplier_items ON whole OR loaded_at < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, whole, material ORDER BY row_seq) = 1
), master AS (
    SELECT row_seq AS master_seq, * EXCLUDE (row_seq, description, mrp_planner)
    FROM clean_material_master
), joined AS (
    SELECT * REPLACE (coalesce(stock_qty, 0) AS stock_qty,
                      coalesce(reserved_qty, 0) AS reserved_qty,
                      coalesce(open_qty, 0) AS open_qty)
    FROM items
    LEFT JOIN reserved USING (run_date, whole, material)
    LEFT JOIN sourced USING (run_date, whole, material)
    LEFT JOIN stock_summary USING (material)
    LEFT JOIN open_order_summary USING (material)
    LEFT JOIN master USING (material)
    LEFT JOIN commodity_lookup USING (material)
)
SELECT *,
       coalesce(requirement_date, delivery_date) AS asked_date,
       open_qty + requested_qty + stock_qty AS available_coverage,
       CASE WHEN upper(material_type) = 'UNBW' THEN max_stock
            WHEN upper(mrp_type) = 'PD' THEN reserved_qty + safety_stock
            ELSE max_stock + reserved_qty END AS demand,
       if(CASE WHEN upper(mrp_type) = 'VB'
               THEN stock_qty < safety_stock AND available_coverage < safety_stock
               ELSE safety_stock + reserved_qty > available_coverage END,
          'YES', 'NO') AS should_purchase,
       if(should_purchase = 'YES', greatest(demand - available_coverage, 0), 0)
           AS theoretical_suggestion,
       CASE WHEN theoretical_suggestion = 0 THEN 0
            WHEN min_lot_size > theoretical_suggestion THEN min_lot_size
            WHEN rounding_value > 1
            THEN ceil(theoretical_suggestion / rounding_value) * rounding_value
            ELSE theoretical_suggestion END AS purchase_suggestion,
       concat_ws(' | ',
           if(doc_type LIKE 'Z%', 'Requisition auto-generated by planning engine (MRP)',
              'Manual purchase requisition'),
           if(regexp_full_match(reservation_number, '[ \t\r\n]*(nan)?[ \t\r\n]*'), NULL,
              'Reservation: ' || reservation_number),
           'Material ' || material || coalesce(' – ' || description, ''),
           'Required by: ' || strftime(asked_date, '%Y-%m-%d'),
           'Current stock: ' || printf('%.0f', stock_qty)) AS justification,
       requested_qty AS converted_qty,
       valuation_price AS converted_price,
       uom_erp IS DISTINCT FROM uom_target AS uom_review,
       if(uom_review, 'Review Conversion', 'ok') AS uom_conversion_status,
       coalesce(asked_date < run_date, false) AS past_date,
       coalesce(contract_name IS NULL AND asked_date BETWEEN run_date AND run_date + 18, false)
           AS spot_lead_time,
       if(past_date OR spot_lead_time, run_date + 19, asked_date) AS final_requirement_date,
       coalesce(requested_qty > 0, true) AS kept,
       vendor_number IS NULL AS no_supplier
FROM joined
