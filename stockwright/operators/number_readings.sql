SELECT row_seq,
       requested_qty AS requested_qty_text,
       valuation_price AS valuation_price_text,
       total_value AS total_value_text,
       cell_number(requested_qty) AS requested_qty,
       cell_number(valuation_price) AS valuation_price,
       cell_number(total_value) AS total_value
FROM requisitions
