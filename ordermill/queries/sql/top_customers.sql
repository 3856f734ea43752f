WITH totals AS (
    SELECT
        strftime(order_date, '%Y-%m') AS order_month,
        customer_id,
        count(*) AS order_count,
        sum(amount) AS total
    FROM clean
    GROUP BY ALL
)
SELECT
    order_month,
    (row_number() OVER (PARTITION BY order_month ORDER BY total DESC, customer_id))::INT AS place,
    customer_id,
    order_count,
    total::DOUBLE AS revenue,
    total::DOUBLE / (sum(total) OVER (PARTITION BY order_month))::DOUBLE AS revenue_share
FROM totals
QUALIFY place <= 10
