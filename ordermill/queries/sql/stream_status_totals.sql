WITH states AS (
    FROM feed
    WHERE order_id IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT status, count(*) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM states
GROUP BY status
