SELECT
    order_date::VARCHAR AS order_date,
    round(sum(unrounded), 2)::DOUBLE AS total_revenue,
    count(*) AS clean_rows,
    sum(amount)::DOUBLE AS clean_amount
FROM round_last_clean
GROUP BY ALL
