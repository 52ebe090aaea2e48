-- Every requisition row typed, with or without a material.
SELECT row_seq,
       cell_text(req_number) AS req_number,
       cell_text(req_item) AS req_item,
       cell_text(material) AS material,
       cell_text(description) AS description,
       cell_number(requested_qty) AS requested_qty,
       cell_text(uom_erp) AS uom_erp,
       cell_number(valuation_price) AS valuation_price,
       cell_number(total_value) AS total_value,
       cell_date(delivery_date) AS delivery_date,
       cell_date(request_date) AS request_date,
       cell_text(plant) AS plant,
       cell_text(storage_location) AS storage_location,
       cell_text(account_category) AS account_category,
       cell_text(doc_type) AS doc_type,
       cell_text(item_category) AS item_category,
       cell_text(contract_ref) AS contract_ref,
       cell_text(mrp_planner) AS mrp_planner,
       cell_text(buyer_group) AS buyer_group,
       cell_text(vendor_name) AS vendor_name,
       cell_text(currency) AS currency,
       loaded_at
FROM requisitions
