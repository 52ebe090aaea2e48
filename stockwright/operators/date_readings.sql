SELECT row_seq,
       delivery_date AS delivery_date_text,
       request_date AS request_date_text,
       cell_date(delivery_date) AS delivery_date,
       cell_date(request_date) AS request_date
FROM requisitions
