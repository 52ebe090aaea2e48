SELECT row_seq,
       cell_text(material) AS material,
       cell_text(vendor_number) AS vendor_number,
       cell_text(vendor_name_platform) AS vendor_name_platform,
       cell_text(contract_name) AS contract_name,
       cell_text(catalog_item_number) AS catalog_item_number,
       cell_text(uom_target) AS uom_target,
       loaded_at
FROM supplier_item_list
