SELECT row_seq,
       cell_text(plant) AS plant,
       cell_text(material) AS material,
       cell_text(description) AS description,
       cell_text(storage_location) AS storage_location,
       coalesce(if(contains(unrestricted_stock, ','), NULL, cell_number(unrestricted_stock)), 0)
           AS unrestricted_stock
FROM warehouse_stock
