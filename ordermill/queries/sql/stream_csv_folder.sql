SELECT
    order_date::VARCHAR AS order_date,
    count(*) AS order_count,
    sum(amount)::DOUBLE AS total_revenue
FROM delivered_clean
GROUP BY ALL
