SELECT
    row_seq,
    order_id, customer_id, country, order_date::VARCHAR AS order_date, amount::DOUBLE AS amount,
    status
FROM export
WHERE status IN ('PAID', 'SHIPPED')
