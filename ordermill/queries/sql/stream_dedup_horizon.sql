WITH flagged AS (
    SELECT *, coalesce(sent_at > lag(sent_at) OVER in_order + INTERVAL 24 HOUR, true) AS starts
    FROM feed
    WHERE reason IS NULL
    WINDOW in_order AS (PARTITION BY order_id ORDER BY sent_at, message_id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY order_id ORDER BY sent_at, message_id) AS burst
    FROM flagged
)
SELECT
    any_value(message_id) FILTER (starts) AS message_id,
    order_id,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    (any_value(amount) FILTER (starts))::DOUBLE AS amount,
    count(*) - 1 AS suppressed
FROM numbered
GROUP BY order_id, burst
