SELECT row_seq, raw_order_id, order_id, raw_customer_id, customer_id FROM export
