SELECT
    sent_at::DATE::VARCHAR AS delivery_date,
    count(*) AS message_count,
    count(*) FILTER (
        order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR amount IS NULL
    ) AS malformed_count,
    malformed_count * 5 <= message_count AS passed,
    if(passed, count(*) FILTER (reason IS NULL), 0) AS released_count
FROM feed
GROUP BY delivery_date
