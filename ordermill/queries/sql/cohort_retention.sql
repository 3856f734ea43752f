WITH placed AS (
    SELECT
        *,
        min(order_date) OVER (PARTITION BY customer_id) AS first_date,
        strftime(first_date, '%Y-%m') AS cohort_month
    FROM clean
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT
    cohort_month,
    ((year(order_date) - year(first_date)) * 12 + month(order_date) - month(first_date))::INT
        AS months_later,
    count(DISTINCT customer_id) AS customer_count,
    cohort_size,
    customer_count / cohort_size AS retention,
    sum(amount)::DOUBLE AS revenue
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
