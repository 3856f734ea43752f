WITH main AS (
    SELECT customer_id, country AS commonest
    FROM clean
    WHERE country <> 'UNKNOWN'
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
)
SELECT
    customer_id,
    count(*) AS order_count,
    count(DISTINCT order_date) AS active_days,
    sum(amount)::DOUBLE AS revenue,
    min(order_date)::VARCHAR AS first_date,
    max(order_date)::VARCHAR AS last_date,
    coalesce(commonest, 'UNKNOWN') AS main_country
FROM clean LEFT JOIN main USING (customer_id)
GROUP BY ALL
