WITH flagged AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER in_order AS starts
    FROM feed
    WHERE order_id IS NOT NULL AND status IS NOT NULL
    WINDOW in_order AS (PARTITION BY order_id ORDER BY sent_at, message_id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY order_id ORDER BY sent_at, message_id) AS period
    FROM flagged
)
SELECT
    order_id,
    period::BIGINT AS version,
    status,
    min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY order_id ORDER BY period) AS valid_to,
    count(*) AS message_count
FROM numbered
GROUP BY order_id, period, status
