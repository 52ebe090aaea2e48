SELECT row_seq, vendor_number, cell_text(vendor_name) AS vendor_name,
       cell_text(parent_number) AS parent_number
FROM supplier_list WHERE cell_text(vendor_number) IS NOT NULL
