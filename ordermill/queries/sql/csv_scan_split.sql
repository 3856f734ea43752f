SELECT
    row_seq,
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    nullif(country, '') AS country,
    nullif(order_date, '') AS order_date,
    nullif(amount, '') AS amount,
    nullif(status, '') AS status
FROM raw_orders
