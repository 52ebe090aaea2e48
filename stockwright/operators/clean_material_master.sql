SELECT row_seq,
       cell_text(material) AS material,
       cell_text(description) AS description,
       cell_text(material_type) AS material_type,
       cell_text(mrp_type) AS mrp_type,
       cell_text(mrp_planner) AS mrp_planner,
       coalesce(cell_number(lead_time), 0) AS lead_time,
       cell_text(reorder_point) AS reorder_point,
       coalesce(cell_number(safety_stock), 0) AS safety_stock,
       coalesce(cell_number(min_lot_size), 0) AS min_lot_size,
       coalesce(cell_number(rounding_value), 0) AS rounding_value,
       coalesce(cell_number(max_stock), 0) AS max_stock,
       cell_text(base_uom) AS base_uom,
       cell_text(material_group) AS material_group,
       cell_text(material_group_desc) AS material_group_desc
FROM material_master
