WITH gaps AS (
    SELECT
        order_date + 1 AS first_day,
        lead(order_date) OVER (ORDER BY order_date) - 1 AS last_day
    FROM daily
)
SELECT
    first_day::VARCHAR AS first_day,
    last_day::VARCHAR AS last_day,
    last_day - first_day + 1 AS day_count,
    (SELECT count(*) FROM export WHERE order_date BETWEEN gaps.first_day AND gaps.last_day)
        AS dropped_rows
FROM gaps
WHERE first_day <= last_day
