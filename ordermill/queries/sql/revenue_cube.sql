SELECT
    coalesce(month, 'all') AS order_month,
    coalesce(country, 'all') AS country,
    coalesce(status, 'all') AS status,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(amount)::DOUBLE AS revenue
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM clean) AS orders
GROUP BY CUBE (month, orders.country, orders.status)
HAVING count(*) > 0
