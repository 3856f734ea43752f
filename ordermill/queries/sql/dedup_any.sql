SELECT
    order_id, customer_id, country, order_date::VARCHAR AS order_date, amount::DOUBLE AS amount,
    status
FROM valid AS source
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id, country, source.order_date, source.amount, status
) = 1
