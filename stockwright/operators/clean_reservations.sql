SELECT row_seq,
       cell_text(plant) AS plant,
       cell_text(reservation_number) AS reservation_number,
       cell_text(reservation_item) AS reservation_item,
       cell_date(requirement_date) AS requirement_date,
       cell_text(material) AS material,
       cell_number(required_qty) AS required_qty,
       cell_number(withdrawal_qty) AS withdrawal_qty,
       cell_text(uom) AS uom,
       cell_text(account_category) AS account_category,
       cell_text(cost_center) AS cost_center,
       cell_text(movement_type) AS movement_type
FROM reservations
