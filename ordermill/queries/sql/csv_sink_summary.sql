SELECT order_date::VARCHAR AS order_date, revenue::DOUBLE AS total_revenue
FROM daily
