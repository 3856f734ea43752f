SELECT row_seq, raw_order_date, order_date::VARCHAR AS order_date FROM export
