WITH last_word AS (
    SELECT order_id, reason IS NOT NULL AS reversed
    FROM (
        SELECT order_id, status, reason, 1 AS part, NULL AS sent_at, row_seq AS seq FROM export
        UNION ALL
        SELECT order_id, status, reason, 2, sent_at, message_id FROM feed
    )
    WHERE reason IS NULL OR status IN ('CANCELLED', 'RETURNED', 'REFUNDED')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY part DESC, sent_at DESC, seq DESC) = 1
)
SELECT
    order_date::VARCHAR AS order_date,
    sum(amount)::DOUBLE AS total_revenue,
    count(*) FILTER (reversed) AS reversed_orders,
    sum(if(reversed, amount, 0))::DOUBLE AS reversed_revenue,
    sum(if(reversed, 0, amount))::DOUBLE AS net_revenue
FROM clean JOIN last_word USING (order_id)
GROUP BY order_date
