SELECT
    order_date::VARCHAR AS order_date,
    sum(amount)::DOUBLE AS total_revenue,
    count(*) AS clean_rows,
    sum(amount)::DOUBLE AS clean_amount
FROM clean
GROUP BY ALL
