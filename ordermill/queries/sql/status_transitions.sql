WITH steps AS (
    SELECT
        lag(status) OVER in_order AS from_status,
        status AS to_status,
        order_id IN (
            SELECT order_id FROM feed
            WHERE order_id IS NOT NULL
            GROUP BY order_id HAVING count(DISTINCT customer_id) > 3
        ) AS placeholder,
        epoch_us(sent_at) - epoch_us(lag(sent_at) OVER in_order) AS microseconds
    FROM feed
    WHERE order_id IS NOT NULL AND status IS NOT NULL
    WINDOW in_order AS (PARTITION BY order_id ORDER BY sent_at, message_id)
),
life(status, stage) AS (
    VALUES ('PENDING', 1), ('PAID', 2), ('SHIPPED', 3), ('CANCELLED', 4), ('RETURNED', 4),
        ('REFUNDED', 5)
)
SELECT
    from_status,
    to_status,
    placeholder,
    count(*) AS transitions,
    (sum(microseconds) * 0.000001)::VARCHAR::DOUBLE / count(*) / 3600 AS mean_hours,
    (max(microseconds) * 0.000001)::VARCHAR::DOUBLE / 3600 AS max_hours,
    (SELECT stage FROM life WHERE status = to_status)
        <= (SELECT stage FROM life WHERE status = from_status) AS backwards
FROM steps
WHERE from_status <> to_status
GROUP BY from_status, to_status, placeholder
