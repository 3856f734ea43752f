WITH choices AS (
    SELECT order_id, order_date, min(amount) AS low, max(amount) AS high FROM valid GROUP BY ALL
),
movable AS (SELECT order_id FROM choices GROUP BY ALL HAVING count(*) > 1)
SELECT
    order_date::VARCHAR AS order_date,
    coalesce(any_value(daily.revenue), 0)::DOUBLE AS first_revenue,
    sum(if(order_id IN (FROM movable), 0, low))::DOUBLE AS least_revenue,
    sum(high)::DOUBLE AS greatest_revenue,
    count(*) FILTER (order_id IN (FROM movable) OR low < high) AS disputed_orders
FROM choices LEFT JOIN daily USING (order_date)
GROUP BY order_date
