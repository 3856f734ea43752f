SELECT
    date_trunc('hour', sent_at) AS window_start,
    coalesce(reason, 'valid') AS outcome,
    count(*) AS message_count
FROM feed
GROUP BY ALL
