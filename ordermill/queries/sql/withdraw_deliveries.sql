WITH failed_days AS (
    SELECT sent_at::DATE AS day
    FROM feed
    GROUP BY day
    HAVING count(*) < 5 * count(*) FILTER (
        order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR amount IS NULL
    )
),
remaining AS (
    FROM feed
    WHERE reason IS NULL AND sent_at::DATE NOT IN (FROM failed_days)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at, message_id) = 1
)
SELECT
    order_id,
    if(remaining.message_id IS NULL, 'removed', 'replaced') AS change,
    feed_new.message_id AS old_message_id,
    feed_new.order_date::VARCHAR AS old_date,
    feed_new.amount::DOUBLE AS old_amount,
    remaining.message_id AS new_message_id,
    remaining.order_date::VARCHAR AS new_date,
    remaining.amount::DOUBLE AS new_amount
FROM feed_new LEFT JOIN remaining USING (order_id)
WHERE feed_new.sent_at::DATE IN (FROM failed_days)
