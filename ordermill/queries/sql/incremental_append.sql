SELECT
    order_id, customer_id, country, order_date::VARCHAR AS order_date, amount::DOUBLE AS amount,
    status, origin
FROM (
    SELECT *, 'export' AS origin FROM clean
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM feed_new
)
