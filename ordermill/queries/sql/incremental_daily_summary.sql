SELECT
    order_date::VARCHAR AS order_date,
    revenue::DOUBLE AS old_revenue,
    count(*) AS added_orders,
    sum(amount)::DOUBLE AS added_revenue,
    (coalesce(revenue, 0) + sum(amount))::DOUBLE AS new_revenue
FROM feed_new LEFT JOIN daily USING (order_date)
GROUP BY order_date, revenue
