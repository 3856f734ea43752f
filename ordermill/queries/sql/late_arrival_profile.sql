WITH lags AS (
    SELECT (sent_at::DATE - order_date)::INT AS lag_days, count(*) AS orders, sum(amount) AS total
    FROM feed_new
    GROUP BY ALL
)
SELECT
    lag_days,
    orders AS order_count,
    total::DOUBLE AS revenue,
    (sum(total) OVER (ORDER BY lag_days))::DOUBLE / (sum(total) OVER ())::DOUBLE AS share_within
FROM lags
