SELECT
    row_number() OVER (ORDER BY order_date) AS position,
    order_date::VARCHAR AS order_date,
    revenue::DOUBLE AS total_revenue
FROM daily
