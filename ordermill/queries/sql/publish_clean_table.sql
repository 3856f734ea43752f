SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(amount)::DOUBLE AS revenue,
    min(order_date)::VARCHAR AS first_date,
    max(order_date)::VARCHAR AS last_date
FROM clean
GROUP BY ALL
