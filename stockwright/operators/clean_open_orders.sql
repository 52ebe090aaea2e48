SELECT row_seq,
       cell_text(material) AS material,
       cell_text(po_number) AS po_number,
       cell_text(order_value) AS order_value,
       coalesce(cell_number(open_qty), 0) AS open_qty,
       cell_date(delivery_date) AS delivery_date
FROM open_orders
