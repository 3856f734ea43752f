WITH latest AS (
    FROM feed
    WHERE reason IS NULL
        OR (order_id IS NOT NULL AND status IN ('CANCELLED', 'RETURNED', 'REFUNDED'))
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT
    order_id, customer_id, country, order_date::VARCHAR AS order_date, amount::DOUBLE AS amount,
    status, message_id
FROM (
    FROM clean WHERE order_id NOT IN (SELECT order_id FROM latest)
    UNION ALL BY NAME
    FROM latest WHERE reason IS NULL
)
