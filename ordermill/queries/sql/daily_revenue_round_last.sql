SELECT order_date::VARCHAR AS order_date, round(sum(unrounded), 2)::DOUBLE AS total_revenue
FROM round_last_clean
GROUP BY ALL
ORDER BY order_date
