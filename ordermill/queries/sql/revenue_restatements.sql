WITH arrivals AS (
    SELECT sent_at::DATE AS run_day, order_date AS day, count(*) AS orders, sum(amount) AS added
    FROM feed_new
    GROUP BY ALL
),
totals AS (
    SELECT
        arrivals.*,
        coalesce(daily.revenue, 0) + sum(added) OVER (PARTITION BY day ORDER BY run_day) AS total
    FROM arrivals LEFT JOIN daily ON daily.order_date = day
)
SELECT
    run_day::VARCHAR AS run_date,
    day::VARCHAR AS order_date,
    orders AS added_orders,
    added::DOUBLE AS added_revenue,
    (total - added)::DOUBLE AS old_revenue,
    total::DOUBLE AS new_revenue
FROM totals
WHERE day < run_day
