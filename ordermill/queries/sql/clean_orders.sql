SELECT
    order_id, customer_id, country, order_date::VARCHAR AS order_date, amount::DOUBLE AS amount,
    status
FROM clean
